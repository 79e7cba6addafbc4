SELECT *, CASE WHEN planned_total > 0 THEN logged_total / planned_total END AS attainment
FROM (
    SELECT w.* EXCLUDE (slope),
        7 * coalesce(first(rate ORDER BY end_date, rate DESC), any_value(slope)) AS planned_total
    FROM (
        SELECT user_id, goal_id, created_at, slope, date_trunc('week', entry_date)::DATE AS week_start,
            sum(value) AS logged_total
        FROM {{dedupe_goals}}
        JOIN {{clean_datapoints}} USING (user_id, goal_id, created_at)
        WHERE lower(goal_type) = 'hustler' AND isfinite(value) AND entry_date IS NOT NULL
        GROUP BY ALL
    ) AS w
    LEFT JOIN {{clean_slope_history}} AS h
        ON h.user_id = w.user_id AND h.goal_id = w.goal_id AND h.created_at = w.created_at
            AND rate IS NOT NULL AND end_date >= week_start
    GROUP BY ALL
)
