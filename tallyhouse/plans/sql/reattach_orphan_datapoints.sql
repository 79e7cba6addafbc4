SELECT o.user_id, o.goal_id, o.created_at, row_count, g.created_at AS matched_created_at,
    date_diff('second', o.created_at, g.created_at) AS shift_seconds
FROM {{check_goal_references}} AS o
LEFT JOIN {{dedupe_goals}} AS g
    ON g.user_id = o.user_id AND g.goal_id = o.goal_id AND abs(date_diff('second', o.created_at, g.created_at)) <= 86400
WHERE table_name = 'datapoints'
QUALIFY 1 = row_number() OVER (
    PARTITION BY o.user_id, o.goal_id, o.created_at ORDER BY abs(shift_seconds), g.created_at
)
