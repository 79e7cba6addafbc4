SELECT lower(autodata_source) AS name, count(*) AS row_count
FROM {{clean_goals}}
WHERE name IS NOT NULL
GROUP BY ALL
ORDER BY row_count DESC, name
