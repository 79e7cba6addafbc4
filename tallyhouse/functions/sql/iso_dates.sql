-- Every readable date in the exports.
SELECT text, try_cast(text AS DATE) AS day
FROM (SELECT entry_date AS text FROM {{merge_datapoint_feeds}} UNION SELECT entry_date FROM next_datapoints)
WHERE regexp_full_match(text, '\d{4}-\d{2}-\d{2}') AND text[1:4] != '0000'
