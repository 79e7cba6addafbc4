SELECT * EXCLUDE (action) FROM {{upsert_goals}}
