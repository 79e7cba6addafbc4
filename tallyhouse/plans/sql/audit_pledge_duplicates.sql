SELECT user_id, goal_id, created_at, logged_at, new_amount, event, data_source,
    unnest(range(2, count(*) + 1)) AS row_num
FROM raw_pledges
GROUP BY user_id, goal_id, created_at, logged_at, new_amount, event, data_source
