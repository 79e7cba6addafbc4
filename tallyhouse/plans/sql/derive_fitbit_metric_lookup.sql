SELECT row_number() OVER (ORDER BY type NULLS LAST)::INT AS id, type
FROM (SELECT DISTINCT lower(metrics) AS type FROM {{clean_fitbit}})
