-- The days of the report year.
SELECT range::DATE AS day FROM range(DATE '2019-01-01', DATE '2020-01-01', INTERVAL 1 DAY)
