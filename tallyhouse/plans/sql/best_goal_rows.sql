-- One row per complete goal key, for the feeds and for the later delivery.
SELECT *, count(*) OVER (PARTITION BY is_delivered, user_id, goal_id, created_at) AS copies
FROM {{typed_goals}}
WHERE user_id IS NOT NULL AND goal_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY is_delivered, user_id, goal_id, created_at
    ORDER BY updated_at DESC NULLS LAST, list_position(['main', 'strava', 'fitbit'], data_source), has_credit_card,
        premium_plan, completion_status, end_date, is_archived, goal_type, slope, target_date, respite_days,
        has_no_excuses, autodata_source, data_source
)
