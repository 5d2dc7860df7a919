-- Timely returns per region and sliding window.
WITH windowed AS (
    SELECT region_name, total_amount,
        time_bucket(INTERVAL 6 HOURS, rental_end_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM rental_transactions LEFT JOIN locations ON location_id = dropoff_location
    WHERE received_at <= rental_end_time + INTERVAL 48 HOURS
)
SELECT region_name, window_start, count(*) AS dropoffs, sum(total_amount) AS revenue FROM windowed GROUP BY ALL
