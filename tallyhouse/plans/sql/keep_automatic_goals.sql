SELECT user_id, goal_id, created_at, autodata_source FROM {{clean_goals}} WHERE autodata_source IS NOT NULL
