-- The dates and users of the user-by-day table.
SELECT count(DISTINCT rental_start_time::DATE) AS distinct_rental_dates, count(DISTINCT user_id) AS distinct_user_ids
FROM rental_transactions WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL
