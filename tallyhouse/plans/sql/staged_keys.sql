-- The goal key of every row of every staging table.
SELECT *, user_id IS NOT NULL AND goal_id IS NOT NULL AND created_at IS NOT NULL AS is_complete
FROM (
    SELECT 'goals' AS entity, user_id, goal_id, created_at FROM {{clean_goals}}
    UNION ALL SELECT 'datapoints', user_id, goal_id, created_at FROM {{clean_datapoints}}
    UNION ALL SELECT 'pledges', user_id, goal_id, created_at FROM {{clean_pledges}}
    UNION ALL SELECT 'slope_history', user_id, goal_id, created_at FROM {{clean_slope_history}}
    UNION ALL SELECT 'fitbit_autodata', user_id, goal_id, created_at FROM {{clean_fitbit}}
    UNION ALL SELECT 'strava_autodata', user_id, goal_id, created_at FROM {{clean_strava}}
)
