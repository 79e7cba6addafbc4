SELECT row_number() OVER (ORDER BY user_id, goal_id, created_at, logged_at, new_amount, members.id) AS id,
    user_id, goal_id, created_at, logged_at, new_amount::DECIMAL(10, 2) AS new_amount, members.id AS event_id
FROM {{clean_pledges}}
LEFT JOIN {{lookup_members}} AS members ON lookup_name = 'events' AND lower(label) = lower(event)
