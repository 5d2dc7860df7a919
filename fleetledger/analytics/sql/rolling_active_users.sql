-- Distinct users of the last 1, 7 and 30 days, counted afresh for every day.
WITH visits AS (
    SELECT DISTINCT user_id, rental_start_time::DATE AS day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM rental_transactions WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today FROM visits
)
SELECT strftime(today, '%Y-%m-%d') AS rental_date,
    count(DISTINCT user_id) FILTER (day = today) AS users_1d,
    count(DISTINCT user_id) FILTER (day > today - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    count(DISTINCT user_id) FILTER (first_day = today) AS new_users
FROM calendar LEFT JOIN visits ON day BETWEEN today - 29 AND today GROUP BY today
