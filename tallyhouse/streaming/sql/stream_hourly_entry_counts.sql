SELECT data_source, date_trunc('hour', logged_at) AS hour_start, count(*) AS entries,
    count(*) - count(value) AS missing_values, max(logged_at) AS last_logged_at
FROM {{clean_datapoints}}
WHERE logged_at IS NOT NULL
GROUP BY ALL
