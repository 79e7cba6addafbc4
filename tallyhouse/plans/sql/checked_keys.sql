-- Every staged row's key, and whether its user or its goal is missing.
SELECT *,
    user_id IS NOT NULL AND NOT EXISTS (FROM {{build_users}} WHERE id = k.user_id) AS lacks_user,
    is_complete AND NOT EXISTS (
        FROM {{clean_goals}} AS g WHERE g.user_id = k.user_id AND g.goal_id = k.goal_id AND g.created_at = k.created_at
    ) AS lacks_goal
FROM {{staged_keys}} AS k
