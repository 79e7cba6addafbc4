SELECT month,
    (SELECT coalesce(sum(entries), 0) FROM {{user_days}} WHERE month = flows.month)::BIGINT AS entries,
    active_users, new_users, churned_users,
    (SELECT coalesce(sum(derailments), 0) FROM {{monthly_derailments}} WHERE month = flows.month)::BIGINT
        AS derailments,
    subscribers, subscription_revenue, pledge_revenue, amount_at_stake,
    (subscription_revenue + pledge_revenue)::DOUBLE / nullif(active_users, 0) AS revenue_per_active_user
FROM {{monthly_user_flows}} AS flows
JOIN {{monthly_revenue}} USING (month)
JOIN {{daily_money_at_stake}} ON day = last_day(month)
