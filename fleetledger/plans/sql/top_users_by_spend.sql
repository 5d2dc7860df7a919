-- The five users who spent most.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
)
SELECT user_id, sum(total_amount) AS total_spent, avg(seconds) AS avg_rental_duration
FROM timed GROUP BY user_id
ORDER BY round(total_spent, 2) DESC NULLS LAST, user_id NULLS LAST LIMIT 5
