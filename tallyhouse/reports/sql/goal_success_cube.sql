SELECT coalesce(kind, 'all') AS goal_type, coalesce(method, 'all') AS tracking, coalesce(tier, 'all') AS plan,
    count(*) AS goals, count(*) FILTER (status = 1) AS won, count(*) FILTER (status = 0) AS lost,
    count(*) FILTER (status = 2) AS ongoing, won / nullif(won + lost, 0) AS success_rate
FROM (
    SELECT coalesce(known_type, 'unknown'), tracking, coalesce(plan, 'none'), completion_status FROM {{labelled_goals}}
) AS g(kind, method, tier, status)
GROUP BY CUBE (kind, method, tier)
HAVING goals > 0
