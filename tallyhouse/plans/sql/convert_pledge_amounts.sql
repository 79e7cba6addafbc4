SELECT user_id, goal_id, created_at, whole::DECIMAL(10, 2) AS new_amount
FROM raw_pledges AS raw
LEFT JOIN {{numbers}} ON text = raw.new_amount
