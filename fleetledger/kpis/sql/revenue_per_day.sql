-- Revenue per start date.
SELECT strftime(rental_start_time, '%Y-%m-%d') AS rental_date, sum(total_amount) AS total_revenue
FROM rental_transactions GROUP BY ALL
