-- Figures per location, city and region, and in total.
SELECT CASE grouping(region_name, city, pickup_location)
        WHEN 0 THEN 'location' WHEN 1 THEN 'city' WHEN 3 THEN 'region' ELSE 'all' END AS grain,
    region_name, city, pickup_location,
    count(rental_id) AS total_transactions, sum(total_amount) AS total_revenue, count(DISTINCT user_id) AS unique_users
FROM rental_transactions LEFT JOIN locations ON location_id = pickup_location
GROUP BY ROLLUP (region_name, city, pickup_location) HAVING count(*) > 0
