-- The entries per user and UTC day of logging.
SELECT user_id, logged_at::DATE AS day, date_trunc('month', logged_at)::DATE AS month, count(*) AS entries
FROM {{clean_datapoints}}
WHERE user_id IS NOT NULL AND logged_at IS NOT NULL
GROUP BY ALL
