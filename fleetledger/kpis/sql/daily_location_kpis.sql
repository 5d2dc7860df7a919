-- Figures by date and location, with each location's days ranked by revenue.
WITH cells AS (
    SELECT strftime(rental_start_time, '%Y-%m-%d') AS rental_date, pickup_location,
        count(rental_id) AS total_transactions, sum(total_amount) AS total_revenue,
        count(DISTINCT user_id) AS unique_users
    FROM rental_transactions WHERE rental_start_time IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN total_revenue IS NOT NULL
    THEN rank() OVER (PARTITION BY pickup_location ORDER BY round(total_revenue, 2) DESC NULLS LAST) END AS day_rank
FROM cells
