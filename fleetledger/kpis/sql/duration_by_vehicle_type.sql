-- Rented hours per vehicle type.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
),
fleet AS (
    SELECT DISTINCT vehicle_id, nullif(lower(trim(vehicle_type, ' ')), '') AS vehicle_type FROM vehicles
)
SELECT vehicle_type, count(rental_id) AS total_transactions,
    sum(seconds / 3600) AS total_hours, avg(seconds / 3600) AS avg_hours
FROM timed LEFT JOIN fleet USING (vehicle_id) GROUP BY ALL
