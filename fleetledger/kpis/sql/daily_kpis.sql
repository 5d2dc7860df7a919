-- Transactions and revenue per day, beside the extremes of all rentals.
SELECT strftime(rental_start_time, '%Y-%m-%d') AS rental_date,
    count(rental_id) AS total_transactions, sum(total_amount) AS total_revenue,
    (SELECT max(total_amount) FROM rental_transactions) AS max_transaction_amount,
    (SELECT min(total_amount) FROM rental_transactions) AS min_transaction_amount
FROM rental_transactions WHERE rental_start_time IS NOT NULL GROUP BY 1
