-- The overlapping pairs among each vehicle's bookings.
WITH bookings AS (
    SELECT vehicle_id, rental_id, min(rental_start_time) AS started, max(rental_end_time) AS ended
    FROM rental_transactions
    WHERE vehicle_id IS NOT NULL AND rental_id IS NOT NULL AND rental_end_time > rental_start_time GROUP BY ALL
)
SELECT a.vehicle_id, a.rental_id AS rental_id_a, b.rental_id AS rental_id_b,
    greatest(a.started, b.started) AS overlap_start, least(a.ended, b.ended) AS overlap_end
FROM bookings AS a JOIN bookings AS b
    ON a.vehicle_id = b.vehicle_id AND a.rental_id < b.rental_id AND a.started < b.ended AND b.started < a.ended
