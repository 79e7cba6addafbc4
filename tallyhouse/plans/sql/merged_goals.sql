-- The raw rows of the three goal feeds.
SELECT *, 'main' AS data_source FROM main_goals
UNION ALL SELECT *, 'strava' FROM strava_goals
UNION ALL SELECT *, 'fitbit' FROM fitbit_goals
