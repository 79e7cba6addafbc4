SELECT row_number() OVER (ORDER BY row_count DESC, name)::INT AS id, name, row_count AS goal_rows
FROM {{rank_integrations}}
