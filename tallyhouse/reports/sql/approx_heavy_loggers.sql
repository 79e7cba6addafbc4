SELECT user_id, count(*) AS approx_entries, sum(count(*)) OVER ()::BIGINT AS total_entries
FROM {{merge_datapoint_feeds}}
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY approx_entries * 1000 >= total_entries
