SELECT entity AS table_name, user_id, count(*) AS row_count FROM {{checked_keys}} WHERE lacks_user GROUP BY ALL
