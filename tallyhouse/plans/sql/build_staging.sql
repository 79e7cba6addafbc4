SELECT
    table_name,
    (SELECT count(*) FROM {{staged_keys}} WHERE 'stg_' || entity = t.table_name) AS row_count,
    CASE table_name
        WHEN 'stg_goals' THEN (SELECT count(*) FROM {{audit_goal_duplicates}})
        WHEN 'stg_datapoints' THEN (SELECT count(*) FROM {{audit_datapoint_duplicates}})
        WHEN 'stg_pledges' THEN (SELECT count(*) FROM {{audit_pledge_duplicates}})
        WHEN 'stg_slope_history' THEN (SELECT count(*) FROM {{audit_slope_duplicates}})
        WHEN 'stg_fitbit_autodata' THEN (SELECT count(*) FROM {{audit_fitbit_duplicates}})
        WHEN 'stg_strava_autodata' THEN (SELECT count(*) FROM {{audit_strava_duplicates}})
    END AS duplicate_rows,
    (SELECT count(DISTINCT row_id) FROM {{unreadable_cells}} WHERE table_name = t.table_name) AS unreadable_rows,
    (
        SELECT count(DISTINCT row_id) FROM {{raw_cells}}
        WHERE table_name = t.table_name AND length(raw_value) > allowed_width
    ) AS overlong_rows,
    (SELECT count(*) FROM {{staged_keys}} WHERE 'stg_' || entity = t.table_name AND NOT is_complete)
        AS incomplete_key_rows
FROM {{staging_tables}} AS t
