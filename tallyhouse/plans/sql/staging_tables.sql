-- The names of the six staging tables.
SELECT 'stg_' || unnest(['goals', 'datapoints', 'pledges', 'slope_history', 'fitbit_autodata', 'strava_autodata'])
    AS table_name
