-- Idle time between each vehicle's consecutive trips, per return location.
WITH trips AS (
    SELECT DISTINCT vehicle_id, rental_start_time AS started, rental_end_time AS ended, pickup_location,
        dropoff_location
    FROM rental_transactions
    WHERE vehicle_id IS NOT NULL AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL AND ended > started
),
followed AS (
    SELECT dropoff_location, lead(pickup_location) OVER timeline AS next_pickup,
        greatest(date_diff('microsecond', ended, lead(started) OVER timeline), 0) / 3600e6 AS idle_hours
    FROM trips WINDOW timeline AS (PARTITION BY vehicle_id ORDER BY started, ended, pickup_location, dropoff_location)
)
SELECT dropoff_location, count(*) AS turnarounds, avg(idle_hours) AS avg_idle_hours, max(idle_hours) AS max_idle_hours,
    count(*) FILTER (next_pickup <> dropoff_location) AS relocations
FROM followed WHERE next_pickup IS NOT NULL GROUP BY ALL
