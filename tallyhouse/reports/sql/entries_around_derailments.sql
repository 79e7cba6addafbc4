WITH derailments AS (
    FROM {{pledge_ledger}} WHERE event = 'RCM' AND year(logged_at) = 2019
), pairs AS (
    SELECT (user_id, goal_id, created_at, seq) AS derailment, d.logged_at::DATE - r.logged_at::DATE AS day_offset
    FROM derailments AS r
    JOIN {{clean_datapoints}} AS d USING (user_id, goal_id, created_at)
)
SELECT day_offset::INT AS day_offset, count(derailment) AS entries,
    count(DISTINCT derailment) AS derailments_with_entry,
    count(derailment) / nullif((SELECT count(*) FROM derailments), 0) AS mean_entries
FROM range(-14, 15) AS offsets(day_offset)
LEFT JOIN pairs USING (day_offset)
GROUP BY 1
