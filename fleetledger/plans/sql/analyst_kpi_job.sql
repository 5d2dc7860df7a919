-- The user-by-day table of the uploads, with ids as text and unreadable times and amounts as null.
WITH trimmed AS (
    SELECT nullif(trim(COLUMNS('rental_id|user_id|rental_start_time|rental_end_time|total_amount'), ' '), '') AS '\0',
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?' AS time_form
    FROM rental_uploads
),
typed AS (
    SELECT rental_id, user_id,
        [
            CASE WHEN regexp_full_match(text, time_form) AND text NOT LIKE '0000%' THEN try_cast(text AS TIMESTAMP) END
            FOR text IN [rental_start_time, rental_end_time]
        ] AS times,
        CASE WHEN regexp_full_match(total_amount, '-?[0-9]+([.][0-9]+)?') THEN total_amount::DOUBLE END AS amount
    FROM trimmed
),
dated AS (
    SELECT *, strftime(times[1], '%Y-%m-%d') AS rental_date,
        date_diff('second', date_trunc('second', times[1]), date_trunc('second', times[2])) AS seconds
    FROM typed
),
per_user_day AS (
    SELECT user_id, rental_date, count(rental_id) AS total_transactions FROM dated GROUP BY ALL
),
per_day AS (
    SELECT rental_date, sum(amount) AS total_revenue FROM dated GROUP BY ALL
),
per_user AS (
    SELECT user_id, max(amount) AS max_transaction_amount, min(amount) AS min_transaction_amount,
        avg(amount) AS avg_transactions_amount, sum(amount) AS total_spent, avg(seconds) AS avg_rental_duration
    FROM dated GROUP BY ALL
)
SELECT * FROM per_user_day JOIN per_day USING (rental_date) JOIN per_user USING (user_id)
