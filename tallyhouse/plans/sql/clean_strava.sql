SELECT user_id, goal_id, utc AS created_at, metrics, activity_type, activity_group
FROM (
    SELECT * REPLACE (
        if(lower(metrics) = 'weighted_duration2', 'weighted_duration', metrics) AS metrics,
        lower(regexp_replace(activity_type, '([a-z])([A-Z])', '\1_\2', 'g')) AS activity_type
    )
    FROM {{named_strava}}
) AS raw
LEFT JOIN {{offset_times}} ON text = raw.created_at
LEFT JOIN {{grouped_activities}} USING (activity_type)
