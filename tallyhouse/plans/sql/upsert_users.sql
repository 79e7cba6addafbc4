WITH candidates AS (
    SELECT user_id AS id, has_credit_card, plans.id AS premium_plan_id, updated_at
    FROM {{typed_goals}}
    LEFT JOIN {{lookup_members}} AS plans ON lookup_name = 'premium_plans' AND label = lower(premium_plan)
    WHERE is_delivered AND user_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id
        ORDER BY updated_at DESC NULLS LAST, list_position(['main', 'strava', 'fitbit'], data_source), created_at,
            goal_id, has_credit_card, lower(premium_plan)
    )
), applied AS (
    SELECT * EXCLUDE (updated_at)
    FROM candidates AS c
    WHERE NOT EXISTS (
        FROM {{clean_goals}} AS g WHERE user_id = c.id AND (c.updated_at IS NULL OR g.updated_at >= c.updated_at)
    )
)
SELECT merged.*,
    CASE
        WHEN stored.id IS NULL THEN 'inserted'
        WHEN merged.has_credit_card != stored.has_credit_card THEN 'updated'
        WHEN merged.premium_plan_id IS DISTINCT FROM stored.premium_plan_id THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (FROM applied UNION ALL FROM {{build_users}} ANTI JOIN applied USING (id)) AS merged
LEFT JOIN {{build_users}} AS stored ON stored.id = merged.id
