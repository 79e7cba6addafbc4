SELECT user_id, goal_id, created_at, unnest(range(2, count(*) + 1)) AS row_num
FROM {{name_fitbit_columns}}
GROUP BY user_id, goal_id, created_at
