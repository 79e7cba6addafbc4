SELECT user_id, goal_id, created_at, if(is_complete, 'repeated_key', 'incomplete_key') AS problem, count(*) AS row_count
FROM {{staged_keys}}
WHERE entity = 'fitbit_autodata'
GROUP BY ALL
HAVING row_count > 1 OR problem = 'incomplete_key'
