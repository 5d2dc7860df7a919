-- Active users and revenue per first month and months since.
WITH dated AS (
    SELECT *, date_trunc('month', rental_start_time) AS month, min(month) OVER (PARTITION BY user_id) AS cohort
    FROM rental_transactions WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL
),
sizes AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INTEGER AS months_since,
    cohort_users, count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
    sum(total_amount) AS revenue
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_users
