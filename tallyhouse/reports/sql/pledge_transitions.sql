SELECT l.amount_before, coalesce(l.event, '-') AS event, l.amount_after, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY l.amount_before) AS share,
    avg(date_diff('second', previous.logged_at, l.logged_at)) AS mean_gap_seconds
FROM {{pledge_ledger}} AS l
JOIN (SELECT * REPLACE (seq + 1 AS seq) FROM {{pledge_ledger}}) AS previous USING (user_id, goal_id, created_at, seq)
GROUP BY 1, 2, 3
