-- Each date's revenue.
SELECT strftime(rental_start_time, '%Y-%m-%d') AS rental_date, sum(total_amount) AS total_revenue
FROM rental_transactions WHERE rental_start_time IS NOT NULL GROUP BY 1
