WITH cells AS (
    SELECT 'stg_goals' AS table_name, *
    FROM (SELECT is_delivered, COLUMNS(* EXCLUDE is_delivered) IS NULL FROM {{typed_goals}})
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE is_delivered)))
    UNION ALL
    SELECT 'stg_datapoints', *
    FROM (SELECT is_delivered, COLUMNS(* EXCLUDE is_delivered) IS NULL FROM {{typed_datapoints}})
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE is_delivered)))
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (NOT is_delivered) AS stored_rows,
    count(*) FILTER (NOT is_delivered AND is_null) AS stored_nulls,
    count(*) FILTER (is_delivered) AS delivered_rows,
    count(*) FILTER (is_delivered AND is_null) AS delivered_nulls,
    (avg(is_null::INT) FILTER (is_delivered) - avg(is_null::INT) FILTER (NOT is_delivered))
        / sqrt(nullif(var_pop(is_null::INT), 0) * (1 / stored_rows + 1 / delivered_rows)) AS z_score
FROM cells
GROUP BY table_name, column_name
