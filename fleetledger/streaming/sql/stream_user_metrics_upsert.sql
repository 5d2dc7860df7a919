-- The stored user table at the end of the stream.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
)
SELECT user_id, sum(total_amount) AS total_spent, avg(seconds) AS avg_rental_duration,
    max(received_at) AS last_received
FROM timed GROUP BY ALL
