SELECT lookup_name, lower(text) AS label, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM (
    FROM (
        SELECT 'premium_plans' AS lookup_name, premium_plan AS text, user_id FROM {{clean_goals}}
        UNION ALL SELECT 'goal_types', goal_type, user_id FROM {{clean_goals}}
        UNION ALL SELECT 'events', event, user_id FROM {{clean_pledges}}
        UNION ALL SELECT 'strava_metrics', metrics, user_id FROM {{clean_strava}}
        UNION ALL SELECT 'fitbit_metrics', metrics, user_id FROM {{clean_fitbit}}
    ) AS used
    ANTI JOIN {{lookup_members}} AS members ON members.lookup_name = used.lookup_name AND lower(label) = lower(text)
    UNION ALL SELECT 'activity_groups', activity_type, user_id FROM {{clean_strava}} WHERE activity_group IS NULL
)
WHERE text IS NOT NULL
GROUP BY ALL
