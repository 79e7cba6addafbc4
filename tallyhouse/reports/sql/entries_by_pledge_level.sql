SELECT date_trunc('month', d.logged_at)::DATE AS month, coalesce(stake, 0) AS amount_at_stake, count(*) AS entries,
    count(DISTINCT (user_id, goal_id, created_at)) AS goals,
    count(DISTINCT (user_id, goal_id, created_at, d.logged_at::DATE)) AS goal_days
FROM {{clean_datapoints}} AS d
ASOF LEFT JOIN (
    SELECT user_id, goal_id, created_at, logged_at, arg_max(amount_after, seq) AS stake
    FROM {{pledge_ledger}} GROUP BY ALL
) AS l USING (user_id, goal_id, created_at, logged_at)
WHERE user_id IS NOT NULL AND goal_id IS NOT NULL AND created_at IS NOT NULL AND d.logged_at IS NOT NULL
GROUP BY 1, 2
