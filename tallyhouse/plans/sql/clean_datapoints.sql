SELECT * EXCLUDE (is_delivered) FROM {{typed_datapoints}} WHERE NOT is_delivered
