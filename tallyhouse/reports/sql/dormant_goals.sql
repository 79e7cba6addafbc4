SELECT user_id, goal_id, created_at, last_logged_at,
    (DATE '2020-01-01' - coalesce(last_logged_at, created_at)::DATE)::INT AS idle_days,
    coalesce(stake, 0) AS amount_at_stake
FROM {{dedupe_goals}}
LEFT JOIN (
    SELECT user_id, goal_id, created_at, max(logged_at) AS last_logged_at
    FROM {{clean_datapoints}}
    WHERE logged_at < '2020-01-01'
    GROUP BY ALL
) USING (user_id, goal_id, created_at)
LEFT JOIN (
    SELECT user_id, goal_id, created_at, arg_max(amount_after, seq) AS stake
    FROM {{pledge_ledger}}
    WHERE logged_at < '2020-01-01'
    GROUP BY ALL
) USING (user_id, goal_id, created_at)
WHERE completion_status = 2 AND NOT is_archived AND idle_days >= 30
