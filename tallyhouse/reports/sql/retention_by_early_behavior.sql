WITH newcomers AS (
    SELECT user_id, min(created_at)::DATE AS start
    FROM {{dedupe_goals}}
    GROUP BY ALL
    HAVING start >= '2019-01-01' AND start + 89 <= '2019-12-31'
), behavior AS (
    SELECT
        (SELECT count(*) FROM {{user_days}} WHERE user_id = n.user_id AND day - start BETWEEN 0 AND 29) AS days,
        EXISTS (FROM {{user_days}} WHERE user_id = n.user_id AND day - start BETWEEN 60 AND 89) AS is_retained,
        EXISTS (
            FROM {{pledge_ledger}} WHERE user_id = n.user_id AND event = 'RCM'
                AND logged_at::DATE - start BETWEEN 0 AND 29
        ) AS derailed_early,
        (SELECT sum(charge) FROM {{pledge_ledger}} WHERE user_id = n.user_id
            AND logged_at::DATE - start BETWEEN 30 AND 89)
            AS charged
    FROM newcomers AS n
)
SELECT
    CASE WHEN days = 0 THEN 'none' WHEN days < 10 THEN 'low' WHEN days < 20 THEN 'medium' ELSE 'high' END
        AS early_activity,
    derailed_early, count(*) AS users, count(*) FILTER (is_retained) AS retained_users,
    retained_users / users AS retention, coalesce(sum(charged), 0)::BIGINT AS later_charged
FROM behavior
GROUP BY 1, 2
