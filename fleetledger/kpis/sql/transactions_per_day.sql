-- Transactions per start date.
SELECT strftime(rental_start_time, '%Y-%m-%d') AS rental_date, count(rental_id) AS total_transactions
FROM rental_transactions GROUP BY ALL
