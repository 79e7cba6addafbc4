SELECT user_id, goal_id, created_at, utc AS logged_at
FROM {{merge_datapoint_feeds}} AS raw
LEFT JOIN {{zulu_times}} ON text = raw.logged_at
