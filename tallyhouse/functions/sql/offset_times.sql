-- Every readable offset time in the exports, with its offset and its UTC time.
SELECT text, shift, try_cast(text[1:19] AS TIMESTAMP) - shift AS utc
FROM (
    SELECT text, to_minutes(try_cast(text[-6:-4] AS INT) * 60 + try_cast(text[-6] || text[-2:] AS INT)) AS shift
    FROM (
        SELECT unnest([created_at, end_date, target_date, updated_at]) AS text FROM {{merged_goals}}
        UNION SELECT unnest([created_at, end_date, target_date, updated_at]) FROM next_goals
        UNION SELECT created_at FROM {{merge_datapoint_feeds}}
        UNION SELECT created_at FROM next_datapoints
        UNION SELECT created_at FROM raw_pledges
        UNION SELECT created_at FROM raw_slope_history
        UNION SELECT createdat FROM fitbit_autodata
        UNION SELECT createdat FROM strava_autodata
    )
    WHERE regexp_full_match(text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?[+-]\d{2}:[0-5]\d')
        AND text[1:4] != '0000' AND text[12:13] < '24' AND text[-5:] <= '14:00'
)
