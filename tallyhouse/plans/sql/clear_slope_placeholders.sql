SELECT user_id, goal_id, created_at, nullif(nullif(end_date, '-'), '61200') AS end_date, nullif(value, '-') AS value,
    nullif(rate, '-') AS rate
FROM raw_slope_history
