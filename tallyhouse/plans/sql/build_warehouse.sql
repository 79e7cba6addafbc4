SELECT
    t.table_name[5:] AS table_name,
    count(entity) AS row_count,
    if(t.table_name = 'stg_goals', (SELECT coalesce(sum(row_count), 0) FROM {{check_goal_primary_key}}), 0)::BIGINT
        AS primary_key_violations,
    count(*) FILTER (lacks_user) AS missing_user_rows,
    count(*) FILTER (lacks_goal) AS missing_goal_rows
FROM {{staging_tables}} AS t
LEFT JOIN {{checked_keys}} ON 'stg_' || entity = t.table_name
GROUP BY t.table_name
UNION ALL SELECT 'users', count(*), 0, 0, 0 FROM {{build_users}}
UNION ALL SELECT 'autodata_integrations', count(*), 0, 0, 0 FROM {{build_integrations}}
UNION ALL SELECT 'activities', count(*), 0, 0, 0 FROM {{build_activities}}
UNION ALL SELECT lookup_name, count(*), 0, 0, 0 FROM {{lookup_members}} GROUP BY lookup_name
