-- The raw strava export under its staging names.
SELECT username AS user_id, slug AS goal_id, createdat AS created_at, metric AS metrics, activitytypes AS activity_type
FROM strava_autodata
