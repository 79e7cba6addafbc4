SELECT * FROM {{clean_datapoints}}
