WITH plans AS (FROM {{lookup_members}} WHERE lookup_name = 'premium_plans')
SELECT
    if(stored.id IS NULL, 'new', coalesce(old_plan.label, 'none')) AS from_plan,
    coalesce(new_plan.label, 'none') AS to_plan,
    count(*) AS users,
    sum(coalesce(new_plan.monthly_fee, 0) - coalesce(old_plan.monthly_fee, 0))::DECIMAL(20, 2) AS monthly_revenue_change
FROM {{upsert_users}} AS merged
LEFT JOIN {{build_users}} AS stored ON stored.id = merged.id
LEFT JOIN plans AS old_plan ON old_plan.id = stored.premium_plan_id
LEFT JOIN plans AS new_plan ON new_plan.id = merged.premium_plan_id
WHERE from_plan != to_plan
GROUP BY from_plan, to_plan
