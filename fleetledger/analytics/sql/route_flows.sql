-- Traffic, opposite traffic and distance per route.
WITH routes AS (
    SELECT pickup_location, dropoff_location, count(*) AS rentals, sum(total_amount) AS revenue
    FROM rental_transactions WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL GROUP BY ALL
)
SELECT route.*, coalesce(back.rentals, 0) AS reverse_rentals,
    2 * 6371 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    )) AS distance_km
FROM routes AS route
LEFT JOIN routes AS back
    ON back.pickup_location = route.dropoff_location AND back.dropoff_location = route.pickup_location
LEFT JOIN locations AS a ON a.location_id = route.pickup_location
LEFT JOIN locations AS b ON b.location_id = route.dropoff_location
