-- Per user and day, joined from three aggregates; the inner joins drop null users and dates.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
),
dated AS (
    SELECT *, strftime(rental_start_time, '%Y-%m-%d') AS rental_date FROM timed
),
per_user_day AS (
    SELECT user_id, rental_date, count(rental_id) AS total_transactions FROM dated GROUP BY ALL
),
per_day AS (
    SELECT rental_date, sum(total_amount) AS total_revenue FROM dated GROUP BY ALL
),
per_user AS (
    SELECT user_id, max(total_amount) AS max_transaction_amount, min(total_amount) AS min_transaction_amount,
        avg(total_amount) AS avg_transactions_amount, sum(total_amount) AS total_spent,
        avg(seconds) AS avg_rental_duration
    FROM dated GROUP BY ALL
)
SELECT * FROM per_user_day JOIN per_day USING (rental_date) JOIN per_user USING (user_id)
