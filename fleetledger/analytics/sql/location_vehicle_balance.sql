-- Pickups, returns and their running difference per location and day.
WITH movements AS (
    SELECT unnest([pickup_location, dropoff_location]) AS location_id,
        unnest([rental_start_time, rental_end_time])::DATE AS activity_date, unnest([true, false]) AS is_pickup
    FROM rental_transactions
    WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL AND rental_end_time > rental_start_time
),
days AS (
    SELECT location_id, activity_date,
        count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM movements GROUP BY ALL
)
SELECT *, sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY activity_date)::BIGINT AS running_balance
FROM days
