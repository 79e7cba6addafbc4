WITH lives AS (
    SELECT coalesce(known_type, 'unknown') AS goal_type, completion_status < 2 AND end_date < '2020-01-01' AS has_ended,
        (if(has_ended, end_date::DATE, DATE '2020-01-01') - created_at::DATE)::INT AS duration_days
    FROM {{labelled_goals}}
    WHERE created_at < '2020-01-01' AND duration_days >= 0
), steps AS (
    SELECT goal_type, duration_days,
        (SELECT count(*) FROM lives WHERE goal_type = l.goal_type AND duration_days >= l.duration_days) AS at_risk,
        count(*) AS ended
    FROM lives AS l
    WHERE has_ended
    GROUP BY goal_type, duration_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY goal_type ORDER BY duration_days) AS survival FROM steps
