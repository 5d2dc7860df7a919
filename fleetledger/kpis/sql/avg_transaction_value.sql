-- The headline figures over all rentals.
SELECT count(rental_id) AS total_transactions, count(total_amount) AS priced_rows,
    sum(total_amount) AS total_revenue, avg(total_amount) AS avg_transaction_value,
    max(total_amount) AS max_transaction_amount, min(total_amount) AS min_transaction_amount
FROM rental_transactions
