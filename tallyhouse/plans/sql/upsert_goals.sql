SELECT * EXCLUDE (is_delivered, copies),
    CASE WHEN NOT is_delivered THEN 'kept' WHEN count(*) OVER rivals = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM {{best_goal_rows}}
WINDOW rivals AS (PARTITION BY user_id, goal_id, created_at)
QUALIFY 1 = row_number() OVER (rivals ORDER BY updated_at DESC NULLS LAST, is_delivered)
