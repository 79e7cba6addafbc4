SELECT user_id, goal_id, created_at, row_number() OVER history AS seq, logged_at, event, new_amount,
    coalesce(lag(new_amount IGNORE NULLS) OVER history, 0) AS amount_before,
    coalesce(new_amount, amount_before) AS amount_after,
    if(event = 'RCM' AND amount_before > 0, amount_before, 0) AS charge
FROM (SELECT DISTINCT user_id, goal_id, created_at, logged_at, upper(event) AS event, new_amount FROM {{clean_pledges}})
WHERE user_id IS NOT NULL AND goal_id IS NOT NULL AND created_at IS NOT NULL AND logged_at IS NOT NULL
WINDOW history AS (
    PARTITION BY user_id, goal_id, created_at ORDER BY logged_at, event NULLS FIRST, new_amount NULLS FIRST
)
