-- The merged location figures, computed in one pass.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
)
SELECT pickup_location, sum(total_amount) AS total_revenue, count(rental_id) AS total_transactions,
    avg(total_amount) AS avg_transaction, max(total_amount) AS max_transaction, min(total_amount) AS min_transaction,
    count(DISTINCT vehicle_id) AS unique_vehicles, sum(seconds / 3600) AS total_hours,
    count(DISTINCT (year(received_at), month(received_at) > 6)) AS batches_seen
FROM timed WHERE pickup_location IS NOT NULL GROUP BY ALL
