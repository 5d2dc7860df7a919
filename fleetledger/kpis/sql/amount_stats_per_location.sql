-- Mean and extreme amounts per pickup location.
SELECT pickup_location, avg(total_amount) AS avg_transaction,
    max(total_amount) AS max_transaction, min(total_amount) AS min_transaction
FROM rental_transactions GROUP BY ALL
