SELECT user_id, premium_plan_id, coalesce(goals, 0) AS goals, coalesce(won, 0) AS won, coalesce(lost, 0) AS lost,
    coalesce(entries, 0) AS entries, coalesce(active_days, 0) AS active_days, first_logged_at, last_logged_at,
    coalesce(derailments, 0) AS derailments, coalesce(charged, 0)::BIGINT AS charged
FROM (SELECT id AS user_id, premium_plan_id FROM {{build_users}})
LEFT JOIN (
    SELECT user_id, count(*) AS goals, count(*) FILTER (completion_status = 1) AS won,
        count(*) FILTER (completion_status = 0) AS lost
    FROM {{dedupe_goals}}
    GROUP BY ALL
) USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS entries, count(DISTINCT logged_at::DATE) AS active_days,
        min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
    FROM {{clean_datapoints}}
    GROUP BY ALL
) USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS derailments, sum(charge) AS charged
    FROM {{pledge_ledger}} WHERE event = 'RCM' GROUP BY ALL
) USING (user_id)
