SELECT user_id, goal_id, created_at, utc AS end_date
FROM {{merged_goals}} AS raw
LEFT JOIN {{offset_times}} ON text = raw.end_date
