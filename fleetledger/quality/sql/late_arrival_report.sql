-- Late records per arrival day.
WITH returned AS (
    SELECT *, received_at > rental_end_time + INTERVAL 24 HOURS AS late
    FROM rental_transactions WHERE rental_end_time IS NOT NULL
)
SELECT received_at::DATE AS received_date, count(*) AS row_count, count(*) FILTER (late) AS late_rows,
    max(date_diff('microsecond', rental_end_time, received_at)) / 3600e6 AS max_delay_hours,
    coalesce(sum(total_amount) FILTER (late), 0) AS late_revenue,
    count(DISTINCT rental_start_time::DATE) FILTER (late) AS reopened_days
FROM returned GROUP BY ALL
