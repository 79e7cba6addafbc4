SELECT id, label AS type, monthly_fee, count(premium_plan) AS goal_rows
FROM {{lookup_members}}
LEFT JOIN {{merged_goals}} ON lower(premium_plan) = label
WHERE lookup_name = 'premium_plans'
GROUP BY ALL
