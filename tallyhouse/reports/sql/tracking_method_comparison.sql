SELECT coalesce(lower(autodata_source), 'manual') AS method, count(*) AS goals, count(DISTINCT user_id) AS users,
    sum(g.entries)::BIGINT AS entries, median(g.entries) AS median_entries, sum(derailments)::BIGINT AS derailments,
    avg(completion_status) FILTER (completion_status < 2) AS success_rate
FROM {{labelled_goals}} AS g
GROUP BY 1
