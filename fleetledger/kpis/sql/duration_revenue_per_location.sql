-- Revenue and rented hours per pickup location.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
)
SELECT pickup_location, sum(total_amount) AS total_revenue_by_location,
    sum(seconds / 3600) AS total_rental_duration_by_location
FROM timed GROUP BY ALL
