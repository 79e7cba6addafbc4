SELECT user_id, goal_id, created_at, new_amount::DECIMAL(10, 2) AS amount, event FROM {{clean_pledges}}
