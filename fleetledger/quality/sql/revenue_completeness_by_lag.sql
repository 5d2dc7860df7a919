-- How much of each month's business had been received a number of days after the rentals started.
WITH lags AS (
    SELECT strftime(rental_start_time, '%Y-%m') AS rental_month, total_amount,
        greatest(received_at::DATE - rental_start_time::DATE, 0)::INTEGER AS days_after_start
    FROM rental_transactions WHERE rental_start_time IS NOT NULL
),
steps AS (
    SELECT DISTINCT rental_month, days_after_start,
        count(*) OVER so_far AS rows_received, count(*) OVER whole_month AS all_rows,
        coalesce(sum(total_amount::DECIMAL(38, 2)) OVER so_far, 0)::DOUBLE AS revenue_received,
        sum(total_amount::DECIMAL(38, 2)) OVER whole_month AS all_revenue
    FROM lags
    WINDOW whole_month AS (PARTITION BY rental_month), so_far AS (PARTITION BY rental_month ORDER BY days_after_start)
)
SELECT rental_month, days_after_start, rows_received, revenue_received, rows_received / all_rows AS row_share,
    CASE WHEN all_revenue > 0 THEN revenue_received / all_revenue END AS revenue_share
FROM steps
