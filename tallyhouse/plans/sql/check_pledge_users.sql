SELECT user_id, row_count FROM {{check_user_references}} WHERE table_name = 'pledges'
