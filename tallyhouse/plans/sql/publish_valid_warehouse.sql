SELECT
    entity AS table_name,
    CASE
        WHEN entity = 'goals' AND NOT is_complete THEN 'incomplete_key'
        WHEN entity = 'goals' AND copy > 1 THEN 'repeated_key'
        WHEN lacks_user THEN 'unknown_user'
        WHEN lacks_goal THEN 'unknown_goal'
        ELSE 'published'
    END AS outcome,
    count(*) AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY entity, user_id, goal_id, created_at) AS copy FROM {{checked_keys}})
GROUP BY ALL
