-- Each user's rentals, cut into sessions at gaps of over 72 hours.
WITH marked AS (
    SELECT *, rental_start_time - INTERVAL 72 HOURS
        > lag(rental_start_time) OVER (PARTITION BY user_id ORDER BY rental_start_time) AS opens
    FROM rental_transactions WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rental_start_time) AS session FROM marked
)
SELECT user_id, min(rental_start_time) AS first_start, max(rental_start_time) AS last_start,
    count(*) AS rentals, sum(total_amount) AS total_spent
FROM numbered GROUP BY user_id, session
