-- Extreme and mean amounts per user.
SELECT user_id, max(total_amount) AS max_transaction_amount, min(total_amount) AS min_transaction_amount,
    avg(total_amount) AS avg_transactions_amount
FROM rental_transactions GROUP BY ALL
