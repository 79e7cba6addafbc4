SELECT user_id, goal_id, created_at, logged_at, value, entry_date, unnest(range(2, count(*) + 1)) AS row_num
FROM {{merge_datapoint_feeds}}
GROUP BY user_id, goal_id, created_at, logged_at, value, entry_date, data_source
