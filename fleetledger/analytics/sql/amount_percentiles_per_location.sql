-- Interpolated percentiles of the amount per location.
SELECT pickup_location, count(*) AS priced_rows,
    quantile_cont(total_amount, 0.25) AS p25, quantile_cont(total_amount, 0.5) AS p50,
    quantile_cont(total_amount, 0.75) AS p75, quantile_cont(total_amount, 0.95) AS p95,
    quantile_cont(total_amount, 0.99) AS p99
FROM rental_transactions WHERE total_amount IS NOT NULL GROUP BY ALL
