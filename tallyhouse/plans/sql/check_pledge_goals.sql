SELECT user_id, goal_id, created_at, row_count FROM {{check_goal_references}} WHERE table_name = 'pledges'
