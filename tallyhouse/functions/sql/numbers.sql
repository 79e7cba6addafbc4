-- Every readable number in the exports, as a double and as a whole amount.
SELECT text, try_cast(text AS DOUBLE) AS number, CASE WHEN abs(number) < 99999999.5 THEN round(number)::INT END AS whole
FROM (SELECT new_amount AS text FROM raw_pledges UNION SELECT unnest([value, rate]) FROM raw_slope_history)
WHERE regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(number)
