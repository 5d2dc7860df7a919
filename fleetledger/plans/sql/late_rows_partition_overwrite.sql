-- A full rebuild of the month-partitioned table, with the load that last wrote each month.
WITH loaded AS (
    SELECT *, strftime(rental_start_time, '%Y-%m') AS rental_month,
        max(CASE WHEN received_at < TIMESTAMP '2025-12-01' THEN 1 ELSE 2 END) OVER (PARTITION BY rental_month)
            AS load_no
    FROM rental_transactions WHERE rental_start_time IS NOT NULL
)
SELECT rental_month, strftime(rental_start_time, '%Y-%m-%d') AS rental_date, pickup_location,
    count(rental_id) AS total_transactions, sum(total_amount) AS total_revenue, load_no
FROM loaded GROUP BY ALL
