SELECT user_id, goal_id, created_at,
    coalesce(COLUMNS(['has_credit_card', 'is_archived', 'has_no_excuses']) ILIKE 'true', false)
FROM {{merged_goals}}
