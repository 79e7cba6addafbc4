SELECT user_id, goal_id, created.utc AS created_at, ended.utc AS end_date, planned.number AS value,
    pace.number AS rate, data_source
FROM raw_slope_history AS raw
LEFT JOIN {{offset_times}} AS created ON created.text = raw.created_at
LEFT JOIN {{epoch_times}} AS ended ON ended.text = nullif(raw.end_date, '61200')
LEFT JOIN {{numbers}} AS planned ON planned.text = raw.value
LEFT JOIN {{numbers}} AS pace ON pace.text = raw.rate
