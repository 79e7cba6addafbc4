WITH members AS (
    SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort_month FROM {{dedupe_goals}} GROUP BY user_id
), cohort_months AS (
    SELECT cohort_month, month, count(DISTINCT members.user_id) AS cohort_users,
        count(DISTINCT ledger.user_id) AS paying_users, coalesce(sum(charge), 0)::BIGINT AS charged
    FROM members
    JOIN {{report_months}} ON year(cohort_month) = year(month) AND month >= cohort_month
    LEFT JOIN {{pledge_ledger}} AS ledger
        ON ledger.user_id = members.user_id AND date_trunc('month', logged_at) = month AND charge > 0
    GROUP BY cohort_month, month
)
SELECT *, sum(charged) OVER (PARTITION BY cohort_month ORDER BY month) / cohort_users AS charged_per_user_so_far
FROM cohort_months
