-- The cleaned datapoints of the feeds and of the later delivery.
SELECT user_id, goal_id, created.utc AS created_at, logged.utc AS logged_at, value, dated.day AS entry_date,
    data_source, is_delivered
FROM (
    SELECT *, false AS is_delivered FROM {{merge_datapoint_feeds}} UNION ALL SELECT *, true FROM next_datapoints
) AS raw
LEFT JOIN {{offset_times}} AS created ON created.text = raw.created_at
LEFT JOIN {{zulu_times}} AS logged ON logged.text = raw.logged_at
LEFT JOIN {{iso_dates}} AS dated ON dated.text = raw.entry_date
