-- The raw cells that are neither a placeholder nor readable in their column's format.
FROM {{raw_cells}}
WHERE CASE
    WHEN column_name IN ('created_at', 'target_date', 'updated_at')
        OR (column_name = 'end_date' AND table_name = 'stg_goals' AND raw_value != '')
        THEN raw_value NOT IN (SELECT text FROM {{offset_times}} WHERE utc IS NOT NULL)
    WHEN table_name = 'stg_datapoints' AND raw_value != '' THEN CASE column_name
        WHEN 'logged_at' THEN raw_value NOT IN (SELECT text FROM {{zulu_times}} WHERE utc IS NOT NULL)
        WHEN 'entry_date' THEN raw_value NOT IN (SELECT text FROM {{iso_dates}} WHERE day IS NOT NULL)
    END
    WHEN table_name IN ('stg_pledges', 'stg_slope_history') AND raw_value != '-' THEN CASE
        WHEN column_name IN ('logged_at', 'end_date')
            THEN raw_value NOT IN (SELECT text FROM {{epoch_times}} WHERE utc IS NOT NULL)
        WHEN column_name IN ('value', 'rate') THEN raw_value NOT IN (SELECT text FROM {{numbers}})
        WHEN column_name = 'new_amount' THEN raw_value NOT IN (SELECT text FROM {{numbers}} WHERE whole IS NOT NULL)
    END
END
