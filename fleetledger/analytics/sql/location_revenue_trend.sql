-- Daily revenue per location without gaps, with moving figures.
WITH days AS (
    SELECT pickup_location, rental_start_time::DATE AS day, count(*) AS pickups, sum(total_amount) AS revenue
    FROM rental_transactions WHERE pickup_location IS NOT NULL AND rental_start_time IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT pickup_location, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY pickup_location
),
series AS (
    SELECT pickup_location, day, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN days USING (pickup_location, day)
)
SELECT pickup_location, strftime(day, '%Y-%m-%d') AS rental_date, revenue,
    avg(revenue) OVER (PARTITION BY pickup_location ORDER BY day ROWS 6 PRECEDING) AS avg_7d,
    avg(revenue) OVER (PARTITION BY pickup_location ORDER BY day ROWS 27 PRECEDING) AS avg_28d,
    sum(revenue) OVER (PARTITION BY pickup_location, year(day) ORDER BY day) AS year_to_date
FROM series
