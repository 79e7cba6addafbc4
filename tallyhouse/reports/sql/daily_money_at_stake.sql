WITH stakes AS (
    SELECT day, coalesce(arg_max(amount_after, seq), 0) AS stake
    FROM {{report_days}}
    JOIN {{dedupe_goals}} AS g ON g.created_at::DATE <= day AND (end_date IS NULL OR end_date::DATE > day)
    LEFT JOIN {{pledge_ledger}} AS l
        ON l.user_id = g.user_id AND l.goal_id = g.goal_id AND l.created_at = g.created_at AND logged_at::DATE <= day
    GROUP BY day, g.user_id, g.goal_id, g.created_at
)
SELECT day, count(stake) AS open_goals, count(*) FILTER (stake > 0) AS staked_goals,
    coalesce(sum(stake) FILTER (stake > 0), 0)::BIGINT AS amount_at_stake
FROM {{report_days}}
LEFT JOIN stakes USING (day)
GROUP BY day
