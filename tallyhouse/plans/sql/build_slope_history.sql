SELECT row_number() OVER (ORDER BY user_id, goal_id, created_at, end_date, value, rate) AS id, * EXCLUDE (data_source)
FROM {{clean_slope_history}}
