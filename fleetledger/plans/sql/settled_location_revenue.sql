-- Each location's figures over all records received, against those over the one record that stands for each rental.
WITH deciding AS (
    SELECT * FROM rental_corrections
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC, correction_id DESC) = 1
),
latest AS (
    SELECT * FROM rental_transactions ANTI JOIN deciding USING (rental_id)
    QUALIFY rental_id IS NULL OR row_number() OVER (
        PARTITION BY rental_id
        ORDER BY received_at DESC, user_id DESC NULLS LAST, vehicle_id DESC NULLS LAST,
            pickup_location DESC NULLS LAST, dropoff_location DESC NULLS LAST, rental_start_time DESC NULLS LAST,
            rental_end_time DESC NULLS LAST, total_amount DESC NULLS LAST
    ) = 1
),
sides AS (
    SELECT false AS settled, rental_id, pickup_location, total_amount FROM rental_transactions
    UNION ALL
    SELECT true, rental_id, pickup_location, total_amount FROM latest
    UNION ALL
    SELECT true, rental_id, pickup_location, total_amount FROM deciding WHERE change_type <> 'delete'
)
SELECT pickup_location,
    count(rental_id) FILTER (NOT settled) AS received_transactions,
    count(rental_id) FILTER (settled) AS settled_transactions,
    coalesce(sum(total_amount) FILTER (NOT settled), 0) AS received_revenue,
    coalesce(sum(total_amount) FILTER (settled), 0) AS settled_revenue
FROM sides GROUP BY pickup_location
