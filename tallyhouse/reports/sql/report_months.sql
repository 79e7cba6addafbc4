-- The months of the report year.
SELECT day AS month FROM {{report_days}} WHERE day(day) = 1
