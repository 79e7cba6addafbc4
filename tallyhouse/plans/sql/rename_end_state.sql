SELECT user_id, goal_id, created_at, end_state AS completion_status FROM {{merged_goals}}
