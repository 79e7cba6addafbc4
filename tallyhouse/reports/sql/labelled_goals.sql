-- Each goal with its known type, its owner's plan and the counts of its entries and derailments.
SELECT g.*, types.label AS known_type, plans.label AS plan,
    if(autodata_source IS NULL, 'manual', 'automatic') AS tracking,
    coalesce(entries, 0) AS entries, last_logged_at, coalesce(derailments, 0) AS derailments,
    coalesce(charged, 0)::BIGINT AS charged
FROM {{dedupe_goals}} AS g
JOIN {{build_users}} AS owners ON owners.id = g.user_id
LEFT JOIN {{lookup_members}} AS types ON types.lookup_name = 'goal_types' AND types.label = lower(goal_type)
LEFT JOIN {{lookup_members}} AS plans ON plans.lookup_name = 'premium_plans' AND plans.id = premium_plan_id
LEFT JOIN (
    SELECT user_id, goal_id, created_at, count(*) AS entries, max(logged_at) AS last_logged_at
    FROM {{clean_datapoints}}
    GROUP BY ALL
) USING (user_id, goal_id, created_at)
LEFT JOIN (
    SELECT user_id, goal_id, created_at, count(*) AS derailments, sum(charge) AS charged
    FROM {{pledge_ledger}}
    WHERE event = 'RCM'
    GROUP BY ALL
) USING (user_id, goal_id, created_at)
