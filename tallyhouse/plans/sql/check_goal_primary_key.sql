SELECT user_id, goal_id, utc AS created_at,
    if(user_id IS NULL OR goal_id IS NULL OR utc IS NULL, 'incomplete_key', 'repeated_key') AS problem,
    count(*) AS row_count, count(DISTINCT raw.created_at) AS spellings
FROM {{merged_goals}} AS raw
LEFT JOIN {{offset_times}} ON text = raw.created_at
GROUP BY user_id, goal_id, utc
HAVING row_count > 1 OR problem = 'incomplete_key'
