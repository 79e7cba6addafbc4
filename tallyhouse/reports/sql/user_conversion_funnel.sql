WITH created AS (
    SELECT user_id, min(created_at) AS t1 FROM {{dedupe_goals}} GROUP BY ALL
), logged AS (
    SELECT *, (SELECT min(logged_at) FROM {{clean_datapoints}} WHERE user_id = u.user_id AND logged_at >= t1) AS t2
    FROM created AS u
), derailed AS (
    SELECT *,
        (SELECT min(logged_at) FROM {{pledge_ledger}} WHERE user_id = u.user_id AND event = 'RCM' AND logged_at >= t2)
            AS t3
    FROM logged AS u
), paid AS (
    SELECT *,
        (SELECT min(logged_at) FROM {{pledge_ledger}} WHERE user_id = u.user_id AND charge > 0 AND logged_at >= t3)
            AS t4
    FROM derailed AS u
), journeys AS (
    SELECT date_trunc('month', t1)::DATE AS cohort_month,
        [t1, t2, t3, t4, (SELECT min(logged_at) FROM {{clean_datapoints}} WHERE user_id = u.user_id AND logged_at > t4)]
            AS times
    FROM paid AS u
)
SELECT cohort_month, step, ['created_goal', 'logged_entry', 'derailed', 'paid', 'logged_again'][step] AS step_name,
    count(times[step]) AS users, users / nullif(count(times[step - 1]), 0) AS conversion,
    median(epoch(times[step]) - epoch(times[step - 1])) AS median_seconds
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM journeys)
GROUP BY cohort_month, step
