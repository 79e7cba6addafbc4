SELECT user_id, goal_id, created_at, utc AS logged_at
FROM raw_pledges AS raw
LEFT JOIN {{epoch_times}} ON text = raw.logged_at
