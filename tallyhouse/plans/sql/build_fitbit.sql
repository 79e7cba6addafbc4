SELECT row_number() OVER (ORDER BY user_id, goal_id, created_at, members.id) AS id,
    user_id, goal_id, created_at, members.id AS metric_id
FROM {{clean_fitbit}}
LEFT JOIN {{lookup_members}} AS members ON lookup_name = 'fitbit_metrics' AND label = lower(metrics)
