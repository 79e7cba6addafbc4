WITH subscriptions AS (
    SELECT DISTINCT month, user_id, monthly_fee
    FROM {{report_months}}
    JOIN {{labelled_goals}} ON created_at < month + INTERVAL 1 MONTH AND (end_date IS NULL OR end_date >= month)
    JOIN {{lookup_members}} ON lookup_name = 'premium_plans' AND label = plan
), months AS (
    SELECT month, count(user_id) AS subscribers, coalesce(sum(monthly_fee), 0)::DECIMAL(20, 2) AS subscription_revenue,
        (SELECT coalesce(sum(charge), 0) FROM {{pledge_ledger}}
            WHERE date_trunc('month', logged_at) = month)::DECIMAL(20, 2)
            AS pledge_revenue
    FROM {{report_months}}
    LEFT JOIN subscriptions USING (month)
    GROUP BY month
)
SELECT *, (subscription_revenue + pledge_revenue)::DECIMAL(20, 2) AS total_revenue,
    sum(total_revenue) OVER (ORDER BY month)::DECIMAL(20, 2) AS cumulative_revenue
FROM months
