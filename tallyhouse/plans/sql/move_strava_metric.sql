SELECT * EXCLUDE (metrics), metrics FROM {{clean_strava}}
