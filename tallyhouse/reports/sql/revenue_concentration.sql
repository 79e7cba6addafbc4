WITH payers AS (
    SELECT sum(charge)::BIGINT AS total,
        ceil(10 * row_number() OVER (ORDER BY total DESC) / count(*) OVER ())::INT AS decile
    FROM {{pledge_ledger}}
    GROUP BY user_id
    HAVING total > 0
)
SELECT decile, count(*) AS users, sum(total)::BIGINT AS charged,
    min(total) AS smallest_total, max(total) AS largest_total,
    sum(charged) OVER (ORDER BY decile) / sum(charged) OVER () AS cumulative_share
FROM payers
GROUP BY decile
