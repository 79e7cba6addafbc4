SELECT user_id, goal_id, created_at, count(*) AS events, max(logged_at) AS last_event_at,
    arg_max(amount_after, seq) AS current_amount, count(*) FILTER (event = 'RCM') AS derailments,
    sum(charge)::BIGINT AS charged
FROM {{pledge_ledger}}
GROUP BY ALL
