SELECT user_id, goal_id, created_at,
    lower(regexp_replace(activity_type, '([a-z])([A-Z])', '\1_\2', 'g')) AS activity_type
FROM {{named_strava}}
