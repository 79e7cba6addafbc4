SELECT
    table_name,
    (SELECT string_agg(column_name, ',' ORDER BY place) FROM {{staging_columns}} WHERE table_name = t.table_name)
        AS column_names,
    count(entity) AS row_count,
    count(DISTINCT (user_id, goal_id, created_at)) FILTER (is_complete) AS goal_keys
FROM {{staging_tables}} AS t
LEFT JOIN {{staged_keys}} ON 'stg_' || entity = table_name
GROUP BY table_name
