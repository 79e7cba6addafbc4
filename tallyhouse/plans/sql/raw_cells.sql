-- Every non-null text cell of the exports, with a number for its row and the width that it is allowed.
SELECT *,
    CASE
        WHEN table_name != 'stg_goals' THEN if(column_name IN ('user_id', 'goal_id'), 64, 50)
        ELSE if(column_name IN ('end_state', 'is_archived', 'goal_type', 'has_no_excuses'), 50, 255)
    END AS allowed_width
FROM (
    UNPIVOT (
        SELECT row_number() OVER () AS row_id, *
        FROM (
            SELECT 'stg_goals' AS table_name, * EXCLUDE (slope, respite_days) FROM {{merged_goals}}
            UNION ALL BY NAME SELECT 'stg_datapoints' AS table_name, * EXCLUDE (value) FROM {{merge_datapoint_feeds}}
            UNION ALL BY NAME SELECT 'stg_pledges' AS table_name, * FROM raw_pledges
            UNION ALL BY NAME SELECT 'stg_slope_history' AS table_name, * FROM raw_slope_history
            UNION ALL BY NAME SELECT 'stg_fitbit_autodata' AS table_name, * FROM {{name_fitbit_columns}}
            UNION ALL BY NAME SELECT 'stg_strava_autodata' AS table_name, * FROM {{named_strava}}
        )
    ) ON COLUMNS(* EXCLUDE (row_id, table_name)) INTO NAME column_name VALUE raw_value
)
