SELECT activity_group, metric, count(*) AS goals, count(DISTINCT user_id) AS users,
    count(*) FILTER (completion_status = 1) AS won, count(*) FILTER (completion_status = 0) AS lost,
    sum(entries)::BIGINT AS entries
FROM (
    SELECT DISTINCT user_id, goal_id, created_at, coalesce(activity_group, 'ungrouped') AS activity_group,
        coalesce(label, 'unknown') AS metric
    FROM {{clean_strava}}
    LEFT JOIN {{lookup_members}} ON lookup_name = 'strava_metrics' AND label = lower(metrics)
)
JOIN {{labelled_goals}} USING (user_id, goal_id, created_at)
GROUP BY ALL
