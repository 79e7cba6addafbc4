SELECT DISTINCT ON (user_id) user_id, goal_id, created_at, data_source
FROM {{clean_goals}}
ORDER BY list_position(['main', 'strava', 'fitbit'], data_source), created_at, goal_id
