SELECT user_id, goal_id, created_at, goal_type_id FROM {{build_goals}}
