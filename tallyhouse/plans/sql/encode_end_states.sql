SELECT user_id, goal_id, created_at, coalesce(list_position(['lost', 'won'], lower(end_state)) - 1, 2) AS end_state
FROM {{merged_goals}}
