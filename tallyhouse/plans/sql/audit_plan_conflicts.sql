WITH plans AS (SELECT user_id, lower(premium_plan) AS plan, count(*) AS n FROM {{merged_goals}} GROUP BY ALL)
SELECT user_id, a.plan AS left_plan, b.plan AS right_plan, a.n * b.n AS pair_count
FROM plans AS a JOIN plans AS b USING (user_id)
WHERE a.plan != b.plan
