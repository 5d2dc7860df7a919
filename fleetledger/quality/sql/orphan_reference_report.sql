-- Ids in rentals that their master table lacks.
WITH orphans AS (
    SELECT 'user_id' AS column_name, user_id AS missing_id, total_amount, received_at
    FROM rental_transactions WHERE user_id NOT IN (SELECT user_id FROM users)
    UNION ALL
    SELECT 'vehicle_id' AS column_name, vehicle_id AS missing_id, total_amount, received_at
    FROM rental_transactions WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
    UNION ALL
    SELECT 'pickup_location' AS column_name, pickup_location AS missing_id, total_amount, received_at
    FROM rental_transactions WHERE pickup_location NOT IN (SELECT location_id FROM locations)
    UNION ALL
    SELECT 'dropoff_location' AS column_name, dropoff_location AS missing_id, total_amount, received_at
    FROM rental_transactions WHERE dropoff_location NOT IN (SELECT location_id FROM locations)
)
SELECT column_name, missing_id, count(*) AS row_count, sum(total_amount) AS revenue, min(received_at) AS first_received
FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
