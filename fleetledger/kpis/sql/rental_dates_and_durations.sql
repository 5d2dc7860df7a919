-- The start date and length of every record.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
)
SELECT rental_id, strftime(rental_start_time, '%Y-%m-%d') AS rental_date,
    seconds AS duration_seconds, seconds / 3600 AS duration_hours
FROM timed
