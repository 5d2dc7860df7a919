-- Twenty steps of each vehicle type's Markov chain over the locations.
WITH RECURSIVE fleet AS (
    SELECT DISTINCT vehicle_id, nullif(lower(trim(vehicle_type, ' ')), '') AS vehicle_type FROM vehicles
),
trips AS (
    SELECT vehicle_type, pickup_location, dropoff_location FROM rental_transactions LEFT JOIN fleet USING (vehicle_id)
    WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
),
moves AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY vehicle_type, pickup_location) AS chance
    FROM trips GROUP BY vehicle_type, pickup_location, dropoff_location
),
ends AS (
    SELECT vehicle_type, unnest([pickup_location, dropoff_location]) AS location_id, unnest([1, 0]) AS pickups
    FROM trips
),
origin AS (
    SELECT vehicle_type, location_id, sum(pickups) / sum(sum(pickups)) OVER (PARTITION BY vehicle_type) AS share
    FROM ends GROUP BY vehicle_type, location_id
),
walk AS (
    SELECT 0 AS step, * FROM origin
    UNION ALL
    SELECT step + 1, walk.vehicle_type, coalesce(dropoff_location, location_id), sum(share * coalesce(chance, 1))
    FROM walk LEFT JOIN moves
        ON moves.vehicle_type IS NOT DISTINCT FROM walk.vehicle_type AND pickup_location = location_id
    WHERE step < 20 GROUP BY ALL
)
SELECT origin.vehicle_type, origin.location_id, origin.share AS start_share, coalesce(walk.share, 0) AS projected_share
FROM origin LEFT JOIN walk
    ON step = 20 AND walk.vehicle_type IS NOT DISTINCT FROM origin.vehicle_type
        AND walk.location_id = origin.location_id
