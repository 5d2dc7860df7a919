-- Every rental expanded into its days, then summed per location and day.
WITH days AS (
    SELECT *, unnest(range(rental_start_time::DATE::TIMESTAMP, rental_end_time, INTERVAL 1 DAY)) AS midnight
    FROM rental_transactions WHERE total_amount IS NOT NULL AND rental_end_time > rental_start_time
),
parts AS (
    SELECT *, date_diff(
        'microsecond', greatest(rental_start_time, midnight), least(rental_end_time, midnight + INTERVAL 1 DAY)
    ) AS micros
    FROM days
)
SELECT pickup_location, midnight::DATE AS accrual_date, count(*) AS rentals_out, sum(micros / 3600e6) AS rented_hours,
    sum(total_amount * micros / date_diff('microsecond', rental_start_time, rental_end_time)) AS earned_revenue
FROM parts GROUP BY ALL
