SELECT g.user_id, g.goal_id, g.created_at, count(logged_at) AS entries, min(logged_at) AS first_logged_at,
    date_diff('second', g.created_at, min(logged_at)) AS seconds_to_first
FROM {{best_goal_rows}} AS g
LEFT JOIN {{typed_datapoints}} AS d
    ON d.is_delivered AND d.user_id = g.user_id AND d.goal_id = g.goal_id AND d.created_at = g.created_at
        AND logged_at >= g.created_at AND logged_at < g.created_at + INTERVAL 7 DAY
WHERE g.is_delivered AND g.created_at >= '2020-01-01'
GROUP BY 1, 2, 3
