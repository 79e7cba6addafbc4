SELECT user_id, goal_id, created_at, nullif(end_date, '') AS end_date, nullif(premium_plan, '') AS premium_plan,
    nullif(autodata_source, '') AS autodata_source
FROM {{merged_goals}}
