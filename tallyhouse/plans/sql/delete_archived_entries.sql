SELECT *
FROM {{clean_datapoints}}
ANTI JOIN (FROM {{clean_goals}} WHERE is_archived) USING (user_id, goal_id, created_at)
