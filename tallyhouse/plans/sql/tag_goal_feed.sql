SELECT * FROM {{merged_goals}} WHERE data_source = 'main'
