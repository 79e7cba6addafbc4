SELECT row_number() OVER (ORDER BY user_id, goal_id, created_at, logged_at, value, entry_date) AS id,
    * EXCLUDE (data_source)
FROM {{clean_datapoints}}
