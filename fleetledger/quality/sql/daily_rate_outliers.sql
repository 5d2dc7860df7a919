-- Rentals more than three interquartile ranges outside their type's quartiles.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
),
fleet AS (
    SELECT DISTINCT vehicle_id, nullif(lower(trim(vehicle_type, ' ')), '') AS vehicle_type FROM vehicles
),
rated AS (
    SELECT *, total_amount / ((seconds + 86399) // 86400) AS daily_rate,
        row_number() OVER (PARTITION BY vehicle_type ORDER BY daily_rate) AS number,
        count(*) OVER (PARTITION BY vehicle_type) AS n
    FROM timed LEFT JOIN fleet USING (vehicle_id) WHERE total_amount IS NOT NULL AND seconds > 0
),
fenced AS (
    SELECT *,
        max(daily_rate) FILTER (number = (n + 3) // 4) OVER (PARTITION BY vehicle_type) AS lower_quartile,
        max(daily_rate) FILTER (number = (3 * n + 3) // 4) OVER (PARTITION BY vehicle_type) AS upper_quartile
    FROM rated
)
SELECT rental_id, vehicle_id, vehicle_type, total_amount, daily_rate, lower_quartile, upper_quartile FROM fenced
WHERE greatest(lower_quartile - daily_rate, daily_rate - upper_quartile) - 3 * (upper_quartile - lower_quartile) > 1e-6
