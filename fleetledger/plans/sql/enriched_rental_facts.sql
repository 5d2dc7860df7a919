-- Every rental record with its date, duration and attributes.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
)
SELECT rental_id, user_id, vehicle_id, pickup_location, total_amount,
    strftime(rental_start_time, '%Y-%m-%d') AS rental_date,
    seconds AS duration_seconds, seconds / 3600 AS duration_hours,
    nullif(lower(trim(vehicle_type, ' ')), '') AS vehicle_type, brand,
    pickup.city AS pickup_city, dropoff.city AS dropoff_city, signup_date
FROM timed
LEFT JOIN (SELECT DISTINCT * FROM vehicles) USING (vehicle_id)
LEFT JOIN users USING (user_id)
LEFT JOIN locations AS pickup ON pickup.location_id = pickup_location
LEFT JOIN locations AS dropoff ON dropoff.location_id = dropoff_location
