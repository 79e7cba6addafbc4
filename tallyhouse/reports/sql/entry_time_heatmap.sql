SELECT *, entries / sum(entries) OVER (PARTITION BY tracking) AS share
FROM (
    SELECT tracking, isodow(logged.utc + shift)::INT AS weekday, hour(logged.utc + shift)::INT AS hour,
        count(*) AS entries, count(DISTINCT raw.user_id) AS users
    FROM {{merge_datapoint_feeds}} AS raw
    JOIN {{offset_times}} AS created ON created.text = raw.created_at
    JOIN {{zulu_times}} AS logged ON logged.text = raw.logged_at AND logged.utc IS NOT NULL
    JOIN {{labelled_goals}} AS g ON g.user_id = raw.user_id AND g.goal_id = raw.goal_id AND g.created_at = created.utc
    GROUP BY ALL
)
