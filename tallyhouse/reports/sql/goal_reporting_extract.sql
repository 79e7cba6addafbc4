SELECT user_id, goal_id, created_at, ['lost', 'won', 'ongoing'][completion_status + 1] AS status,
    known_type AS goal_type, plan, lower(autodata_source) AS integration, entries, last_logged_at, derailments, charged,
    coalesce(slope_rows, 0) AS slope_rows, activities, fitbit_metrics
FROM {{labelled_goals}}
LEFT JOIN (
    SELECT user_id, goal_id, created_at, count(*) AS slope_rows FROM {{clean_slope_history}} GROUP BY ALL
) USING (user_id, goal_id, created_at)
LEFT JOIN (
    SELECT user_id, goal_id, created_at, string_agg(DISTINCT activity_type, '|' ORDER BY activity_type) AS activities
    FROM {{clean_strava}}
    WHERE activity_type != ''
    GROUP BY ALL
) USING (user_id, goal_id, created_at)
LEFT JOIN (
    SELECT user_id, goal_id, created_at,
        string_agg(DISTINCT lower(metrics), '|' ORDER BY lower(metrics)) AS fitbit_metrics
    FROM {{clean_fitbit}}
    WHERE metrics != ''
    GROUP BY ALL
) USING (user_id, goal_id, created_at)
