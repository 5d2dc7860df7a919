-- Rentals received more than once.
SELECT rental_id, count(*) AS row_count,
    count(DISTINCT (
        user_id, vehicle_id, pickup_location, dropoff_location, rental_start_time, rental_end_time, total_amount
    )) AS versions,
    min(received_at) AS first_received, max(received_at) AS last_received,
    sum(total_amount) - max(total_amount) AS surplus_revenue
FROM rental_transactions WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(*) > 1
