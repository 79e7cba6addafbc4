SELECT row_number() OVER (ORDER BY row_count DESC, name)::INT AS id, *
FROM (SELECT lower(goal_type) AS name, count(*) AS row_count FROM {{clean_goals}} WHERE name IS NOT NULL GROUP BY ALL)
