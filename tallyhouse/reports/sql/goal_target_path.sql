WITH RECURSIVE points AS (
    SELECT *, lag(end_date) OVER (PARTITION BY user_id, goal_id, created_at ORDER BY end_date) AS start_date,
        date_diff('second', start_date, end_date) / 86400 AS days
    FROM (
        SELECT DISTINCT ON (user_id, goal_id, created_at, end_date) *
        FROM {{clean_slope_history}}
        WHERE user_id IS NOT NULL AND goal_id IS NOT NULL AND created_at IS NOT NULL AND end_date IS NOT NULL
            AND coalesce(value, rate) IS NOT NULL
        ORDER BY value DESC NULLS LAST, rate DESC NULLS LAST
    )
), walked AS (
    SELECT user_id, goal_id, created_at, end_date, start_date, value AS end_value, rate AS daily_rate
    FROM points
    WHERE start_date IS NULL
    UNION ALL
    SELECT user_id, goal_id, created_at, p.end_date, p.start_date, coalesce(value, w.end_value + rate * days),
        coalesce(rate, (value - w.end_value) / days)
    FROM walked AS w
    JOIN points AS p USING (user_id, goal_id, created_at)
    WHERE p.start_date = w.end_date
)
SELECT * FROM walked
