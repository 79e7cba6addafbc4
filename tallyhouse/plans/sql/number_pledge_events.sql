SELECT row_number() OVER (ORDER BY logged_at, user_id, goal_id, created_at, new_amount, event, data_source) AS id, *
FROM {{clean_pledges}}
