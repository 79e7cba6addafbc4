SELECT user_id, goal_id, created_at, date_trunc('month', entry_date)::DATE AS month, count(*) AS entries,
    count(DISTINCT entry_date) AS active_days, sum(value) FILTER (isfinite(value)) AS total_value,
    first(value ORDER BY entry_date DESC, logged_at DESC NULLS LAST, value DESC) FILTER (isfinite(value))
        AS latest_value,
    CASE WHEN bool_and(is_appended) THEN 'inserted' WHEN bool_or(is_appended) THEN 'updated' ELSE 'kept' END AS action
FROM (
    SELECT * EXCLUDE (data_source), false AS is_appended FROM {{clean_datapoints}}
    UNION ALL SELECT * EXCLUDE (id), true FROM {{append_datapoints}}
)
WHERE user_id IS NOT NULL AND goal_id IS NOT NULL AND created_at IS NOT NULL AND entry_date IS NOT NULL
GROUP BY 1, 2, 3, 4
