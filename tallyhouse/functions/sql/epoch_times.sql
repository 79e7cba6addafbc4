-- Every readable epoch in the exports.
SELECT text, CASE WHEN seconds < 32536771200 THEN make_timestamp(seconds * 1000000) END AS utc
FROM (
    SELECT text, try_cast(split_part(text, '.', 1) AS BIGINT) AS seconds
    FROM (SELECT logged_at AS text FROM raw_pledges UNION SELECT end_date FROM raw_slope_history)
    WHERE regexp_full_match(text, '\d+(\.\d+)?')
)
