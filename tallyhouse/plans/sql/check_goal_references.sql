SELECT *, EXISTS (FROM {{clean_goals}} AS g WHERE g.user_id = k.user_id AND g.goal_id = k.goal_id) AS other_version
FROM (
    SELECT entity AS table_name, user_id, goal_id, created_at, count(*) AS row_count
    FROM {{checked_keys}}
    WHERE lacks_goal
    GROUP BY ALL
) AS k
