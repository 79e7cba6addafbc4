-- The cleaned goal rows of the feeds and of the later delivery.
SELECT
    user_id,
    coalesce(has_credit_card ILIKE 'true', false) AS has_credit_card,
    nullif(premium_plan, '') AS premium_plan,
    goal_id,
    created.utc AS created_at,
    coalesce(list_position(['lost', 'won'], lower(end_state)) - 1, 2) AS completion_status,
    ended.utc AS end_date,
    coalesce(is_archived ILIKE 'true', false) AS is_archived,
    goal_type,
    slope,
    target.utc AS target_date,
    respite_days,
    coalesce(has_no_excuses ILIKE 'true', false) AS has_no_excuses,
    nullif(autodata_source, '') AS autodata_source,
    updated.utc AS updated_at,
    data_source,
    is_delivered
FROM (SELECT *, false AS is_delivered FROM {{merged_goals}} UNION ALL SELECT *, true FROM next_goals) AS raw
LEFT JOIN {{offset_times}} AS created ON created.text = raw.created_at
LEFT JOIN {{offset_times}} AS ended ON ended.text = raw.end_date
LEFT JOIN {{offset_times}} AS target ON target.text = raw.target_date
LEFT JOIN {{offset_times}} AS updated ON updated.text = raw.updated_at
