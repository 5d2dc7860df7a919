-- The highest running count of pickups minus returns per location.
WITH changes AS (
    SELECT pickup_location, unnest([rental_start_time, rental_end_time]) AS instant, unnest([1, -1]) AS change
    FROM rental_transactions WHERE pickup_location IS NOT NULL AND rental_end_time > rental_start_time
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY pickup_location ORDER BY instant) AS rentals_out FROM changes
)
SELECT pickup_location, rentals_out::BIGINT AS peak_rentals, instant AS first_peak_at FROM levels
QUALIFY row_number() OVER (PARTITION BY pickup_location ORDER BY rentals_out DESC, instant) = 1
