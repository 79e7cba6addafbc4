SELECT data_source, date_trunc('month', logged_at)::DATE AS month, count(*) AS entries,
    count(*) FILTER (delay < -1) AS early_entries, count(*) FILTER (delay > 1) AS late_entries,
    quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.99) AS p99_delay, max(delay) AS max_delay
FROM (SELECT *, (logged_at::DATE - entry_date)::INT AS delay FROM {{clean_datapoints}})
WHERE delay IS NOT NULL
GROUP BY ALL
