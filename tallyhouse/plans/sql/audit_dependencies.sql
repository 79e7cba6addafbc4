WITH observed AS (
    SELECT 'user_plan' AS dependency, [user_id] AS determinant, premium_plan AS dependent FROM {{clean_goals}}
    UNION ALL SELECT 'user_card', [user_id], has_credit_card::VARCHAR FROM {{clean_goals}}
    UNION ALL SELECT 'goal_type', [user_id, goal_id], goal_type FROM {{clean_goals}}
    UNION ALL SELECT 'goal_feed', [user_id, goal_id, created_at::VARCHAR], data_source FROM {{clean_goals}}
    UNION ALL SELECT 'strava_metric', [user_id, goal_id, created_at::VARCHAR], metrics FROM {{clean_strava}}
    UNION ALL SELECT 'fitbit_metric', [user_id, goal_id, created_at::VARCHAR], metrics FROM {{clean_fitbit}}
), tallies AS (
    SELECT dependency, determinant, lower(dependent), count(*) AS n
    FROM observed
    WHERE list_count(determinant) = len(determinant)
    GROUP BY ALL
), determinants AS (
    SELECT dependency, determinant, count(*) AS variants, sum(n) - max(n) AS changes FROM tallies GROUP BY ALL
)
SELECT dependency, count(variants) AS group_count, count(*) FILTER (variants > 1) AS violating_groups,
    coalesce(sum(changes), 0)::BIGINT AS rows_to_change
FROM unnest(['user_plan', 'user_card', 'goal_type', 'goal_feed', 'strava_metric', 'fitbit_metric']) AS names(dependency)
LEFT JOIN determinants USING (dependency)
GROUP BY ALL
