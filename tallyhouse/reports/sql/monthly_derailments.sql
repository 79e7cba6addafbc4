SELECT date_trunc('month', logged_at)::DATE AS month, coalesce(known_type, 'unknown') AS goal_type,
    count(*) AS derailments, count(*) FILTER (charge > 0) AS paid_derailments,
    count(DISTINCT (user_id, goal_id, created_at)) AS goals, count(DISTINCT user_id) AS users,
    sum(charge)::BIGINT AS charged
FROM {{pledge_ledger}}
LEFT JOIN {{labelled_goals}} USING (user_id, goal_id, created_at)
WHERE event = 'RCM'
GROUP BY 1, 2
