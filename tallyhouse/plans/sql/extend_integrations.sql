SELECT row_number() OVER (ORDER BY stored.id NULLS LAST, n DESC, name)::INT AS id, name, stored.id IS NULL AS is_new,
    coalesce(n, 0) AS delivered_rows
FROM {{build_integrations}} AS stored
FULL JOIN (SELECT lower(autodata_source) AS name, count(*) AS n FROM next_goals WHERE name != '' GROUP BY ALL)
    USING (name)
