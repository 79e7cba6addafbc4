SELECT username AS user_id, slug AS goal_id, createdat AS created_at, fitbit_field AS metrics FROM fitbit_autodata
