-- Every readable Zulu time in the exports, to the nearest second.
SELECT text, date_trunc('second', try_cast(text[:-2] AS TIMESTAMP) + INTERVAL 500 MILLISECOND) AS utc
FROM (SELECT logged_at AS text FROM {{merge_datapoint_feeds}} UNION SELECT logged_at FROM next_datapoints)
WHERE regexp_full_match(text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
    AND text[1:4] != '0000' AND text[12:13] < '24'
