WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, id FROM {{dedupe_goals}} JOIN {{build_integrations}} ON name = lower(autodata_source)
), holders AS (
    SELECT user_id, []::INT[] AS ids, count(*) OVER () AS n FROM uses GROUP BY user_id
    UNION ALL
    SELECT user_id, list_append(ids, id), n
    FROM holders JOIN uses USING (user_id)
    WHERE id > coalesce(ids[-1], 0)
    QUALIFY count(*) OVER (PARTITION BY ids, id) >= greatest(3, n / 100)
)
SELECT array_to_string(ids, ',') AS integration_ids, len(ids)::INT AS set_size, count(*) AS users, users / n AS support
FROM holders
WHERE len(ids) > 0
GROUP BY ids, n
