SELECT user_id, goal_id, created_at, data_source
FROM {{merged_goals}}
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 DESC NULLS LAST, 4
