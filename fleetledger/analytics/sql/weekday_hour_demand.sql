-- Pickups per location, weekday and hour.
WITH cells AS (
    SELECT pickup_location, isodow(rental_start_time)::INTEGER AS iso_weekday,
        hour(rental_start_time)::INTEGER AS start_hour, count(*) AS pickups, sum(total_amount) AS revenue
    FROM rental_transactions WHERE pickup_location IS NOT NULL AND rental_start_time IS NOT NULL GROUP BY ALL
)
SELECT *, pickups / sum(pickups) OVER (PARTITION BY pickup_location) AS pickup_share FROM cells
