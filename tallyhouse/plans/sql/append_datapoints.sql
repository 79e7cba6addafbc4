SELECT
    (SELECT count(*) FROM {{clean_datapoints}})
        + row_number() OVER (ORDER BY user_id, goal_id, created_at, logged_at, value, entry_date) AS id,
    * EXCLUDE (data_source, is_delivered)
FROM {{typed_datapoints}} AS d
WHERE is_delivered AND NOT EXISTS (
    FROM {{clean_datapoints}} AS s
    WHERE (s.user_id, s.goal_id, s.created_at, s.logged_at, s.value, s.entry_date)
        IS NOT DISTINCT FROM (d.user_id, d.goal_id, d.created_at, d.logged_at, d.value, d.entry_date)
)
