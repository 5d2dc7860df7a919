-- Every listed vehicle, ranked by revenue within its type.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
),
fleet AS (
    SELECT DISTINCT vehicle_id, nullif(lower(trim(vehicle_type, ' ')), '') AS vehicle_type FROM vehicles
),
figures AS (
    SELECT vehicle_id, vehicle_type, count(rental_id) AS total_transactions,
        coalesce(sum(total_amount), 0) AS total_revenue, coalesce(sum(seconds / 3600), 0) AS total_hours,
        max(rental_start_time) AS last_start
    FROM fleet LEFT JOIN timed USING (vehicle_id) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY vehicle_type ORDER BY round(total_revenue * 100)::BIGINT DESC) AS revenue_rank
FROM figures
