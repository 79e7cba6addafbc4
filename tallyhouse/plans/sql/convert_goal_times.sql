SELECT user_id, goal_id, created_at, target_date, updated_at FROM {{clean_goals}}
