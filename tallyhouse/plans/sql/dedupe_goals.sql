SELECT * EXCLUDE (is_delivered) FROM {{best_goal_rows}} WHERE NOT is_delivered
