SELECT user_id AS id, has_credit_card, plans.id AS premium_plan_id
FROM {{clean_goals}}
LEFT JOIN {{lookup_members}} AS plans ON lookup_name = 'premium_plans' AND label = lower(premium_plan)
WHERE user_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY list_position(['main', 'strava', 'fitbit'], data_source), created_at, goal_id, has_credit_card,
        lower(premium_plan)
)
