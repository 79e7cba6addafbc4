WITH times AS (
    SELECT 'stg_goals' AS table_name, 'end_date' AS column_name, created_at, end_date AS own_time FROM {{clean_goals}}
    UNION ALL SELECT 'stg_goals', 'target_date', created_at, target_date FROM {{clean_goals}}
    UNION ALL SELECT 'stg_goals', 'updated_at', created_at, updated_at FROM {{clean_goals}}
    UNION ALL SELECT 'stg_datapoints', 'logged_at', created_at, logged_at FROM {{clean_datapoints}}
    UNION ALL SELECT 'stg_datapoints', 'entry_date', created_at, entry_date FROM {{clean_datapoints}}
    UNION ALL SELECT 'stg_pledges', 'logged_at', created_at, logged_at FROM {{clean_pledges}}
    UNION ALL SELECT 'stg_slope_history', 'end_date', created_at, end_date FROM {{clean_slope_history}}
)
SELECT table_name, column_name, count(days) AS compared_rows, count(*) FILTER (days > 1) AS early_rows,
    max(days::INT) FILTER (days > 1) AS most_days_early
FROM (SELECT *, created_at::DATE - own_time::DATE AS days FROM times)
GROUP BY ALL
