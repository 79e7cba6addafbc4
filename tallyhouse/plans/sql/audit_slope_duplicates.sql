SELECT user_id, goal_id, created_at, end_date, value, rate, data_source, unnest(range(2, count(*) + 1)) AS row_num
FROM raw_slope_history
GROUP BY user_id, goal_id, created_at, end_date, value, rate, data_source
