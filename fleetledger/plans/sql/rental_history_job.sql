-- Each rental's state, looked up afresh at every instant at which something happened to it, and cut into periods.
WITH events AS (
    SELECT * RENAME (received_at AS happened), false AS corrects FROM rental_transactions
    UNION ALL BY NAME
    SELECT * RENAME (changed_at AS happened), true AS corrects FROM rental_corrections
),
instants AS (
    SELECT DISTINCT rental_id, happened AS instant FROM events
),
states AS (
    SELECT rental_id, instant,
        CASE WHEN change_type IS DISTINCT FROM 'delete' THEN struct_pack(
            user_id, vehicle_id, pickup_location, dropoff_location, rental_start_time, rental_end_time, total_amount
        ) END AS state
    FROM instants JOIN events USING (rental_id) WHERE happened <= instant
    QUALIFY row_number() OVER (
        PARTITION BY rental_id, instant
        ORDER BY corrects DESC, happened DESC, correction_id DESC, user_id DESC, vehicle_id DESC, pickup_location DESC,
            dropoff_location DESC, rental_start_time DESC, rental_end_time DESC, total_amount DESC
    ) = 1
),
changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY rental_id ORDER BY instant)
),
periods AS (
    SELECT *, lead(instant) OVER (PARTITION BY rental_id ORDER BY instant) AS valid_to FROM changes
)
SELECT rental_id, state.*, row_number() OVER (PARTITION BY rental_id ORDER BY instant) AS version,
    instant AS valid_from, valid_to
FROM periods WHERE state IS NOT NULL
