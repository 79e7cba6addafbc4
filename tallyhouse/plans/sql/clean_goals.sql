SELECT * EXCLUDE (is_delivered) FROM {{typed_goals}} WHERE NOT is_delivered
