SELECT * EXCLUDE (data_source),
    arg_min(data_source, list_position(['main', 'strava', 'fitbit'], data_source)) AS data_source, count(*) AS copies
FROM {{clean_datapoints}}
GROUP BY ALL
