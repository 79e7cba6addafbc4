WITH active AS (
    SELECT user_id FROM {{clean_goals}} WHERE created_at >= '2019-07-01' OR updated_at >= '2019-07-01'
    UNION SELECT user_id FROM {{clean_datapoints}} WHERE logged_at >= '2019-07-01'
    UNION SELECT user_id FROM {{clean_pledges}} WHERE logged_at >= '2019-07-01'
), judged AS (
    SELECT *, user_id IS NOT NULL AND NOT EXISTS (FROM active WHERE user_id = named.user_id) AS is_erased
    FROM (SELECT entity, user_id FROM {{staged_keys}} UNION ALL SELECT 'users', id FROM {{build_users}}) AS named
), listed AS (
    SELECT unnest([table_name, table_name[5:]]) AS name, table_name[5:] AS entity FROM {{staging_tables}}
    UNION ALL SELECT 'users', 'users'
)
SELECT name AS table_name, count(*) FILTER (is_erased) AS erased_rows,
    count(DISTINCT user_id) FILTER (is_erased) AS erased_users, count(*) FILTER (NOT is_erased) AS remaining_rows
FROM listed
LEFT JOIN judged USING (entity)
GROUP BY name
