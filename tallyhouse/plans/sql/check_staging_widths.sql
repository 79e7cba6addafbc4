SELECT table_name, column_name, allowed_width, count(*) AS overlong_rows, max(length(raw_value))::INT AS longest
FROM {{raw_cells}}
WHERE length(raw_value) > allowed_width
GROUP BY ALL
