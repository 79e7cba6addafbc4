WITH entries AS (
    FROM {{clean_datapoints}} WHERE isfinite(value)
), distances AS (
    SELECT *, abs(value - median_value) AS distance
    FROM entries
    JOIN (
        SELECT user_id, goal_id, created_at,
            (quantile_disc(value, 0.5) - quantile_disc(-value, 0.5)) / 2 AS median_value
        FROM entries
        GROUP BY ALL
    ) USING (user_id, goal_id, created_at)
), deviations AS (
    SELECT user_id, goal_id, created_at,
        (quantile_disc(distance, 0.5) - quantile_disc(-distance, 0.5)) / 2 AS median_deviation
    FROM distances
    GROUP BY ALL
)
SELECT user_id, goal_id, created_at, count(*) AS entries, median_value, median_deviation,
    count(*) FILTER (0.6745 * distance > 3.5 * median_deviation) AS outliers, max(distance) AS largest_distance
FROM distances JOIN deviations USING (user_id, goal_id, created_at)
GROUP BY ALL
HAVING count(*) >= 10 AND median_deviation > 0 AND outliers > 0
