SELECT table_name, id, label, length(label)::INT AS label_length, referring_rows
FROM (
    SELECT 'autodata_integrations', id, name, goal_rows FROM {{build_integrations}}
    UNION ALL
    SELECT 'activities', id, type, (SELECT count(*) FROM {{clean_strava}} WHERE activity_type = type)
    FROM {{build_activities}}
) AS members(table_name, id, label, referring_rows)
WHERE length(label) > 50
