SELECT DISTINCT * EXCLUDE (data_source, is_delivered) FROM {{typed_datapoints}}
