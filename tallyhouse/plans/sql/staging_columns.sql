-- The columns of the six staging tables, in order.
SELECT table_name, unnest(string_split(names, ' ')) AS column_name,
    generate_subscripts(string_split(names, ' '), 1) AS place
FROM (VALUES
    ('stg_goals', 'user_id has_credit_card premium_plan goal_id created_at completion_status end_date is_archived '
        || 'goal_type slope target_date respite_days has_no_excuses autodata_source updated_at data_source'),
    ('stg_datapoints', 'user_id goal_id created_at logged_at value entry_date data_source'),
    ('stg_pledges', 'user_id goal_id created_at logged_at new_amount event data_source'),
    ('stg_slope_history', 'user_id goal_id created_at end_date value rate data_source'),
    ('stg_fitbit_autodata', 'user_id goal_id created_at metrics'),
    ('stg_strava_autodata', 'user_id goal_id created_at metrics activity_type activity_group')
) AS tables(table_name, names)
