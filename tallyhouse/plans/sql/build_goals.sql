SELECT user_id, goal_id, created_at, completion_status + 1 AS status_id, end_date, is_archived,
    types.id AS goal_type_id, slope, target_date, respite_days, has_no_excuses, integrations.id AS autodata_id,
    updated_at, feeds.id AS data_source_id
FROM {{clean_goals}}
LEFT JOIN {{lookup_members}} AS types ON types.lookup_name = 'goal_types' AND types.label = lower(goal_type)
LEFT JOIN {{lookup_members}} AS feeds ON feeds.lookup_name = 'data_sources' AND feeds.label = data_source
LEFT JOIN {{build_integrations}} AS integrations ON name = lower(autodata_source)
