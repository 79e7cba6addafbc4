SELECT *, 'main' AS data_source FROM main_datapoints
UNION ALL SELECT *, 'strava' FROM strava_datapoints
UNION ALL SELECT *, 'fitbit' FROM fitbit_datapoints
