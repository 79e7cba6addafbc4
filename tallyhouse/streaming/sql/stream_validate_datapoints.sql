SELECT
    d.data_source,
    CASE
        WHEN user_id IS NOT NULL AND id IS NULL THEN 'unknown_user'
        WHEN user_id IS NOT NULL AND goal_id IS NOT NULL AND created_at IS NOT NULL AND copies IS NULL
            THEN 'unknown_goal'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS row_count
FROM {{typed_datapoints}} AS d
LEFT JOIN {{dedupe_goals}} USING (user_id, goal_id, created_at)
LEFT JOIN {{build_users}} ON id = user_id
WHERE is_delivered
GROUP BY ALL
