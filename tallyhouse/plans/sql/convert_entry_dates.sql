SELECT user_id, goal_id, created_at, day AS entry_date
FROM {{merge_datapoint_feeds}} AS raw
LEFT JOIN {{iso_dates}} ON text = raw.entry_date
