SELECT user_id, goal_id, created_at, try_cast(value AS DOUBLE) AS value, try_cast(rate AS DOUBLE) AS rate
FROM raw_slope_history
