SELECT user_id, goal_id, created_at, activity_type, unnest(range(2, count(*) + 1)) AS row_num
FROM {{named_strava}}
GROUP BY user_id, goal_id, created_at, activity_type
