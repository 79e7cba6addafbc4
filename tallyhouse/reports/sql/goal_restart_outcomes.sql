SELECT
    coalesce(['lost', 'won', 'ongoing'][previous_status + 1], 'none') AS previous_outcome,
    count(*) AS goals,
    count(*) FILTER (completion_status = 1) AS won,
    count(*) FILTER (completion_status = 0) AS lost,
    avg(gap_seconds / 86400) AS mean_pause_days,
    won / nullif(won + lost, 0) AS success_rate
FROM {{goal_version_history}}
GROUP BY previous_outcome
