-- Rented hours per user.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
)
SELECT user_id, count(seconds) AS timed_rentals, sum(seconds / 3600) AS total_rental_hours
FROM timed GROUP BY ALL
