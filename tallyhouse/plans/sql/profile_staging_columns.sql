-- Cells are compared as text. A negative zero is made zero first.
WITH rows_as_text AS (
    SELECT 'stg_goals' AS table_name, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(slope = 0, 0, slope) AS slope) FROM {{clean_goals}})
    UNION ALL BY NAME
    SELECT 'stg_datapoints' AS table_name, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(value = 0, 0, value) AS value) FROM {{clean_datapoints}})
    UNION ALL BY NAME
    SELECT 'stg_slope_history' AS table_name, COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (if(value = 0, 0, value) AS value, if(rate = 0, 0, rate) AS rate) FROM {{clean_slope_history}}
    )
    UNION ALL BY NAME SELECT 'stg_pledges' AS table_name, COLUMNS(*)::VARCHAR FROM {{clean_pledges}}
    UNION ALL BY NAME SELECT 'stg_fitbit_autodata' AS table_name, COLUMNS(*)::VARCHAR FROM {{clean_fitbit}}
    UNION ALL BY NAME SELECT 'stg_strava_autodata' AS table_name, COLUMNS(*)::VARCHAR FROM {{clean_strava}}
), cells AS (
    FROM rows_as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM {{staging_columns}}
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY ALL
