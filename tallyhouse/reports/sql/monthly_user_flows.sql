SELECT month, count(*) FILTER (is_active) AS active_users, count(*) FILTER (is_active AND is_first) AS new_users,
    count(*) FILTER (is_active AND was_active) AS retained_users,
    active_users - new_users - retained_users AS returned_users,
    count(*) FILTER (was_active AND NOT is_active) AS churned_users
FROM (
    SELECT month, month IN months AS is_active, (month - INTERVAL 1 MONTH)::DATE IN months AS was_active,
        month = list_min(months) AS is_first
    FROM {{report_months}}
    LEFT JOIN (SELECT list(DISTINCT month) AS months FROM {{user_days}} GROUP BY user_id) ON list_min(months) <= month
)
GROUP BY month
