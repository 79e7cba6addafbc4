SELECT user_id, goal_id, created_at, if(lower(metrics) = 'weighted_duration2', 'weighted_duration', metrics) AS metrics
FROM {{named_strava}}
