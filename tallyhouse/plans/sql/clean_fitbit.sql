SELECT user_id, goal_id, utc AS created_at, metrics
FROM {{name_fitbit_columns}} AS raw
LEFT JOIN {{offset_times}} ON text = raw.created_at
