SELECT user_id, deleted.has_credit_card, deleted.premium_plan_id, count(*) AS deleted_rows,
    deleted.has_credit_card != kept.has_credit_card OR deleted.premium_plan_id IS DISTINCT FROM kept.premium_plan_id
        AS differs
FROM (
    SELECT user_id, has_credit_card, id AS premium_plan_id
    FROM {{clean_goals}}
    LEFT JOIN {{lookup_members}} ON lookup_name = 'premium_plans' AND label = lower(premium_plan)
    EXCEPT ALL FROM {{build_users}}
) AS deleted
JOIN {{build_users}} AS kept ON id = user_id
GROUP BY ALL
