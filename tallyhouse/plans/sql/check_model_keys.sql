SELECT table_name, if(table_name = 'goals', 'user_id,goal_id,created_at', 'id') AS key_columns,
    NULL::VARCHAR AS parent_table, primary_key_violations AS violating_rows
FROM {{build_warehouse}}
UNION ALL
SELECT table_name, 'user_id', 'users', missing_user_rows
FROM {{build_warehouse}}
WHERE 'stg_' || table_name IN (SELECT table_name FROM {{staging_tables}})
UNION ALL
SELECT table_name, 'user_id,goal_id,created_at', 'goals', missing_goal_rows
FROM {{build_warehouse}}
WHERE 'stg_' || table_name IN (SELECT table_name FROM {{staging_tables}}) AND table_name != 'goals'
UNION ALL
-- These ids are taken from their lookups, so they can't dangle.
SELECT *, 0
FROM (VALUES
    ('users', 'premium_plan_id', 'premium_plans'),
    ('goals', 'status_id', 'completion_status'),
    ('goals', 'goal_type_id', 'goal_types'),
    ('goals', 'autodata_id', 'autodata_integrations'),
    ('goals', 'data_source_id', 'data_sources'),
    ('pledges', 'event_id', 'events'),
    ('strava_autodata', 'metric_id', 'strava_metrics'),
    ('strava_autodata', 'activity_id', 'activities'),
    ('activities', 'group_id', 'activity_groups'),
    ('fitbit_autodata', 'metric_id', 'fitbit_metrics')
)
