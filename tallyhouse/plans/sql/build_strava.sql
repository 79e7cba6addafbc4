SELECT row_number() OVER (ORDER BY user_id, goal_id, created_at, activities.id, members.id) AS id,
    user_id, goal_id, created_at, activities.id AS activity_id, members.id AS metric_id
FROM {{clean_strava}}
LEFT JOIN {{build_activities}} AS activities ON type = activity_type
LEFT JOIN {{lookup_members}} AS members ON lookup_name = 'strava_metrics' AND label = lower(metrics)
