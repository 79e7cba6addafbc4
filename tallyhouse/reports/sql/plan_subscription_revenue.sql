SELECT label AS plan, count(u.id) AS users, count(*) FILTER (has_credit_card) AS users_with_card,
    (SELECT count(*) FROM {{labelled_goals}} AS g WHERE completion_status = 2 AND coalesce(g.plan, 'none') = label)
        AS ongoing_goals,
    (count(u.id) * monthly_fee)::DECIMAL(20, 2) AS monthly_revenue
FROM (
    SELECT id, label, monthly_fee FROM {{lookup_members}} WHERE lookup_name = 'premium_plans'
    UNION ALL SELECT NULL, 'none', 0
) AS p
LEFT JOIN {{build_users}} AS u ON premium_plan_id IS NOT DISTINCT FROM p.id
GROUP BY label, monthly_fee
