SELECT table_name, column_name, raw_value, count(*) AS row_count FROM {{unreadable_cells}} GROUP BY ALL
