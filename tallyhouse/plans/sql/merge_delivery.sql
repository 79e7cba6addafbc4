SELECT table_name, action, count(*) AS row_count
FROM (
    SELECT 'autodata_integrations' AS table_name, 'inserted' AS action FROM {{extend_integrations}} WHERE is_new
    UNION ALL SELECT 'users', action FROM {{upsert_users}}
    UNION ALL SELECT 'goals', action FROM {{upsert_goals}}
    UNION ALL SELECT 'datapoints', 'inserted' FROM {{append_datapoints}}
)
WHERE action != 'kept'
GROUP BY ALL
