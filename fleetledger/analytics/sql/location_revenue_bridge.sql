-- The change in each location's revenue from one year to the next, split into its three causes.
WITH timed AS (
    SELECT *, date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) / 3600
        AS hours
    FROM rental_transactions WHERE pickup_location IS NOT NULL AND total_amount > 0
),
years AS (
    SELECT pickup_location, year(rental_start_time)::INTEGER AS rental_year, sum(total_amount) AS revenue,
        count(*) AS rentals, avg(hours) AS length, sum(total_amount) / sum(hours) AS rate
    FROM timed WHERE hours > 0 GROUP BY ALL
)
SELECT now.pickup_location, now.rental_year, was.revenue AS previous_revenue, now.revenue,
    (now.rentals - was.rentals) * was.length * was.rate AS volume_effect,
    now.rentals * (now.length - was.length) * was.rate AS length_effect,
    now.rentals * now.length * (now.rate - was.rate) AS rate_effect
FROM years AS now
JOIN years AS was ON was.pickup_location = now.pickup_location AND was.rental_year = now.rental_year - 1
