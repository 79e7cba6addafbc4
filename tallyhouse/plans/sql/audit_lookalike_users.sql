SELECT *, count(*) OVER (PARTITION BY plain_id) AS spellings
FROM (
    SELECT lower(trim(user_id, ' ')) AS plain_id, user_id,
        count(*) FILTER (entity = 'goals') AS goal_rows, count(*) FILTER (entity != 'goals') AS child_rows
    FROM {{staged_keys}}
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
QUALIFY spellings > 1
