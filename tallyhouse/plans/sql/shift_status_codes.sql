SELECT user_id, goal_id, created_at, completion_status + 1 AS completion_status FROM {{clean_goals}}
