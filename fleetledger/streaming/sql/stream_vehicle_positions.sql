-- Each vehicle's latest return.
SELECT vehicle_id, dropoff_location AS location_id, rental_end_time AS returned_at, received_at
FROM rental_transactions WHERE vehicle_id IS NOT NULL AND rental_end_time IS NOT NULL AND dropoff_location IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY rental_end_time DESC, received_at DESC, dropoff_location DESC
) = 1
