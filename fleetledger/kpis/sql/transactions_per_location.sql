-- Transactions per pickup location.
SELECT pickup_location, count(rental_id) AS total_transactions
FROM rental_transactions GROUP BY ALL
