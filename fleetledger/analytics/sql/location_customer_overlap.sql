-- Common customers of each pair of locations.
WITH customers AS (
    SELECT pickup_location, user_id, count(*) OVER (PARTITION BY pickup_location) AS size
    FROM rental_transactions WHERE pickup_location IS NOT NULL AND user_id IS NOT NULL
    GROUP BY pickup_location, user_id
)
SELECT a.pickup_location AS location_a, b.pickup_location AS location_b, count(*) AS shared_users,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM customers AS a JOIN customers AS b ON a.user_id = b.user_id AND a.pickup_location < b.pickup_location
GROUP BY location_a, location_b, a.size, b.size
