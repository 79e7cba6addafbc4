WITH seconds AS (
    SELECT user_id, logged_at, count(*) AS entries,
        date_diff('second', lag(logged_at) OVER (PARTITION BY user_id ORDER BY logged_at), logged_at) AS pause
    FROM {{clean_datapoints}}
    WHERE user_id IS NOT NULL AND logged_at IS NOT NULL
    GROUP BY user_id, logged_at
)
SELECT user_id, min(logged_at) AS session_start, max(logged_at) AS session_end, sum(entries)::BIGINT AS entries
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY logged_at) AS sitting FROM seconds)
GROUP BY user_id, sitting
