SELECT d.day, coalesce(sum(entries) FILTER (u.day = d.day), 0)::BIGINT AS entries,
    count(DISTINCT user_id) FILTER (u.day = d.day) AS active_users,
    count(DISTINCT user_id) FILTER (u.day > d.day - 7) AS active_7d, count(DISTINCT user_id) AS active_28d
FROM {{report_days}} AS d
LEFT JOIN {{user_days}} AS u ON u.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
