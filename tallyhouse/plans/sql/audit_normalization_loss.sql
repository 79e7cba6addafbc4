WITH owned AS (
    SELECT goals.*, users.has_credit_card AS owner_card, plans.label AS owner_plan
    FROM {{clean_goals}} AS goals
    LEFT JOIN {{build_users}} AS users ON users.id = goals.user_id
    LEFT JOIN {{lookup_members}} AS plans ON lookup_name = 'premium_plans' AND plans.id = users.premium_plan_id
), labels AS (
    SELECT 'goal_types' AS lookup_name, goal_type AS text FROM {{clean_goals}}
    UNION ALL SELECT 'completion_status', ['lost', 'won', 'ongoing'][completion_status + 1] FROM {{clean_goals}}
    UNION ALL SELECT 'autodata_integrations', autodata_source FROM {{clean_goals}}
    UNION ALL SELECT 'data_sources', data_source FROM {{clean_goals}}
    UNION ALL SELECT 'events', event FROM {{clean_pledges}}
    UNION ALL SELECT 'strava_metrics', metrics FROM {{clean_strava}}
    UNION ALL SELECT 'activities', activity_type FROM {{clean_strava}}
    UNION ALL SELECT 'activity_groups', activity_group FROM {{clean_strava}}
    UNION ALL SELECT 'fitbit_metrics', metrics FROM {{clean_fitbit}}
), members AS (
    SELECT lookup_name, id, label FROM {{lookup_members}}
    UNION ALL SELECT 'autodata_integrations', id, name FROM {{build_integrations}}
    UNION ALL SELECT 'activities', id, type FROM {{build_activities}}
)
SELECT 'stg_goals.has_credit_card' AS column_name, count(*) AS row_count,
    count(*) FILTER (has_credit_card IS DISTINCT FROM owner_card) AS lost_values
FROM owned
UNION ALL
SELECT 'stg_goals.premium_plan', count(*), count(*) FILTER (lower(premium_plan) IS DISTINCT FROM owner_plan)
FROM owned
UNION ALL
SELECT column_name, count(labels.lookup_name), count(text) - count(members.id)
FROM (VALUES
    ('stg_goals.goal_type', 'goal_types'),
    ('stg_goals.completion_status', 'completion_status'),
    ('stg_goals.autodata_source', 'autodata_integrations'),
    ('stg_goals.data_source', 'data_sources'),
    ('stg_pledges.event', 'events'),
    ('stg_strava_autodata.activity_type', 'activities'),
    ('stg_strava_autodata.activity_group', 'activity_groups'),
    ('stg_strava_autodata.metrics', 'strava_metrics'),
    ('stg_fitbit_autodata.metrics', 'fitbit_metrics')
) AS sites(column_name, site_lookup)
LEFT JOIN labels ON labels.lookup_name = site_lookup
LEFT JOIN members ON members.lookup_name = site_lookup AND lower(members.label) = lower(text)
GROUP BY column_name
