SELECT *,
    greatest(length(user_id), length(goal_id), 0) > 64
        OR greatest(length(created_at), length(metrics), length(activity_type), 0) > 50 AS is_overlong
FROM {{named_strava}}
