-- The largest and the smallest amount.
SELECT max(total_amount) AS max_transaction_amount, min(total_amount) AS min_transaction_amount
FROM rental_transactions
