SELECT table_name, 'main' IN feeds AS in_main, 'strava' IN feeds AS in_strava, 'fitbit' IN feeds AS in_fitbit,
    count(*) AS records, sum(len(feeds))::BIGINT AS row_count
FROM (
    SELECT 'stg_goals' AS table_name, list(data_source) AS feeds
    FROM {{clean_goals}} GROUP BY user_id, goal_id, created_at
    UNION ALL SELECT 'stg_datapoints', list(data_source)
    FROM {{clean_datapoints}} GROUP BY user_id, goal_id, created_at, logged_at, value, entry_date
    UNION ALL SELECT 'stg_pledges', list(data_source)
    FROM {{clean_pledges}} GROUP BY user_id, goal_id, created_at, logged_at, new_amount, event
    UNION ALL SELECT 'stg_slope_history', list(data_source)
    FROM {{clean_slope_history}} GROUP BY user_id, goal_id, created_at, end_date, value, rate
)
GROUP BY ALL
