-- Total and mean hours per pickup location.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
)
SELECT pickup_location, count(seconds) AS timed_rentals,
    sum(seconds / 3600) AS total_hours, avg(seconds / 3600) AS avg_hours
FROM timed GROUP BY ALL
