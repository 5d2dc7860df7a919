-- Each type's share of a location, and its lift over the network.
WITH fleet AS (
    SELECT DISTINCT vehicle_id, nullif(lower(trim(vehicle_type, ' ')), '') AS vehicle_type FROM vehicles
),
cells AS (
    SELECT pickup_location, vehicle_type, count(*) AS rentals, sum(total_amount) AS revenue
    FROM rental_transactions LEFT JOIN fleet USING (vehicle_id) WHERE pickup_location IS NOT NULL GROUP BY ALL
)
SELECT *, rentals / sum(rentals) OVER (PARTITION BY pickup_location) AS type_share,
    type_share / (sum(rentals) OVER (PARTITION BY vehicle_type) / sum(rentals) OVER ()) AS lift
FROM cells
