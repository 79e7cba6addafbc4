WITH days AS (
    SELECT DISTINCT {'user_id': user_id, 'goal_id': goal_id, 'created_at': created_at} AS goal, entry_date AS day
    FROM {{clean_datapoints}}
    WHERE user_id IS NOT NULL AND goal_id IS NOT NULL AND created_at IS NOT NULL AND entry_date IS NOT NULL
), runs AS (
    SELECT goal, starts.day AS first_day, min(ends.day) - starts.day + 1 AS days,
        starts.day - lag(min(ends.day)) OVER (PARTITION BY goal ORDER BY starts.day) - 1 AS gap
    FROM (FROM days EXCEPT SELECT goal, day + 1 FROM days) AS starts
    JOIN (FROM days EXCEPT SELECT goal, day - 1 FROM days) AS ends USING (goal)
    WHERE ends.day >= starts.day
    GROUP BY goal, starts.day
)
SELECT goal.user_id, goal.goal_id, goal.created_at, sum(days)::BIGINT AS active_days, count(*) AS streaks,
    max(days) AS longest_streak, first(first_day ORDER BY days DESC, first_day) AS longest_start,
    coalesce(max(gap), 0) AS longest_gap
FROM runs
GROUP BY goal
