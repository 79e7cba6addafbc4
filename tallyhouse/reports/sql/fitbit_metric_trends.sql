SELECT metric, date_trunc('month', entry_date)::DATE AS month, count(DISTINCT (user_id, goal_id, created_at)) AS goals,
    count(*) AS entries, avg(value) AS mean_value, median(value) AS median_value
FROM (SELECT DISTINCT user_id, goal_id, created_at, lower(metrics) AS metric FROM {{clean_fitbit}})
JOIN {{clean_datapoints}} USING (user_id, goal_id, created_at)
JOIN {{lookup_members}} ON lookup_name = 'fitbit_metrics' AND label = metric
WHERE isfinite(value) AND entry_date IS NOT NULL
GROUP BY ALL
