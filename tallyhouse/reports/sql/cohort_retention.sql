SELECT cohort_month, m.month AS activity_month, date_diff('month', cohort_month, m.month)::INT AS months_since,
    count(DISTINCT c.user_id) AS cohort_users, count(DISTINCT u.user_id) AS active_users,
    active_users / cohort_users AS retention
FROM (
    SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort_month FROM {{dedupe_goals}} GROUP BY ALL
) AS c
JOIN {{report_months}} AS m ON m.month >= cohort_month
LEFT JOIN {{user_days}} AS u ON u.user_id = c.user_id AND u.month = m.month
GROUP BY cohort_month, m.month
