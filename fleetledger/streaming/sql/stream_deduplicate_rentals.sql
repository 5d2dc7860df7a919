-- Each version of a rental once, and every record without a rental id.
SELECT * EXCLUDE (received_at), min(received_at) AS first_received
FROM rental_transactions WHERE rental_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT * FROM rental_transactions WHERE rental_id IS NULL
