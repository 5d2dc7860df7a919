-- Different vehicles per pickup location.
SELECT pickup_location, count(DISTINCT vehicle_id) AS unique_vehicles
FROM rental_transactions GROUP BY ALL
