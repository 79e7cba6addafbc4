WITH flags AS (SELECT user_id, lower(has_credit_card) AS flag, count(*) AS n FROM {{merged_goals}} GROUP BY ALL)
SELECT user_id, a.flag AS left_value, b.flag AS right_value, a.n * b.n AS pair_count
FROM flags AS a JOIN flags AS b USING (user_id)
WHERE a.flag != b.flag
