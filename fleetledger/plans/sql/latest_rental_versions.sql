-- The latest record of each rental.
SELECT *, count(*) OVER (PARTITION BY rental_id) AS copies
FROM rental_transactions WHERE rental_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY rental_id
    ORDER BY received_at DESC, user_id DESC NULLS LAST, vehicle_id DESC NULLS LAST, pickup_location DESC NULLS LAST,
        dropoff_location DESC NULLS LAST, rental_start_time DESC NULLS LAST, rental_end_time DESC NULLS LAST,
        total_amount DESC NULLS LAST
) = 1
