SELECT user_id, goal_id, created_at, (row_number() OVER versions)::INT AS version,
    lead(created_at) OVER versions AS valid_to, valid_to IS NULL AS is_current, completion_status,
    lag(completion_status) OVER versions AS previous_status,
    date_diff('second', lag(end_date) OVER versions, created_at) AS gap_seconds
FROM {{dedupe_goals}}
WINDOW versions AS (PARTITION BY user_id, goal_id ORDER BY created_at)
