WITH steps AS (
    SELECT *, least(row_number() OVER (PARTITION BY user_id, goal_id, created_at ORDER BY seq), 10)::INT AS step
    FROM {{pledge_ledger}}
    WHERE event = 'RCM'
)
SELECT
    step,
    count(*) AS derailments,
    sum(charge)::BIGINT AS charged,
    count(*) FILTER (completion_status = 0 AND end_date::DATE - logged_at::DATE BETWEEN 0 AND 14) AS followed_by_quit,
    avg(charge) AS mean_charge,
    followed_by_quit / derailments AS quit_rate
FROM steps
JOIN {{dedupe_goals}} USING (user_id, goal_id, created_at)
GROUP BY step
