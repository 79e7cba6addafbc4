SELECT members.*, count(used.id) AS uses
FROM {{lookup_members}} AS members
LEFT JOIN (
    SELECT 'premium_plans' AS lookup_name, premium_plan_id AS id FROM {{build_users}}
    UNION ALL SELECT 'completion_status', status_id FROM {{build_goals}}
    UNION ALL SELECT 'goal_types', goal_type_id FROM {{build_goals}}
    UNION ALL SELECT 'data_sources', data_source_id FROM {{build_goals}}
    UNION ALL SELECT 'events', event_id FROM {{build_pledges}}
    UNION ALL SELECT 'strava_metrics', metric_id FROM {{build_strava}}
    UNION ALL SELECT 'activity_groups', group_id FROM {{build_activities}}
    UNION ALL SELECT 'fitbit_metrics', metric_id FROM {{build_fitbit}}
) AS used USING (lookup_name, id)
GROUP BY ALL
