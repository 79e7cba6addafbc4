SELECT user_id, goal_id, created.utc AS created_at, logged.utc AS logged_at, amount.whole AS new_amount,
    nullif(event, '-') AS event, data_source
FROM raw_pledges AS raw
LEFT JOIN {{offset_times}} AS created ON created.text = raw.created_at
LEFT JOIN {{epoch_times}} AS logged ON logged.text = raw.logged_at
LEFT JOIN {{numbers}} AS amount ON amount.text = raw.new_amount
