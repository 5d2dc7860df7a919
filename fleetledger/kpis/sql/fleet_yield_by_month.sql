-- What each vehicle type earned per listed vehicle and day in each month.
WITH fleet AS (
    SELECT DISTINCT vehicle_id, nullif(lower(trim(vehicle_type, ' ')), '') AS vehicle_type FROM vehicles
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY vehicle_type) AS listed_vehicles FROM fleet
)
SELECT vehicle_type, strftime(rental_start_time, '%Y-%m') AS rental_month, listed_vehicles,
    count(DISTINCT vehicle_id) AS rented_vehicles, coalesce(sum(total_amount), 0) AS revenue,
    revenue / listed_vehicles / max(day(last_day(rental_start_time))) AS revenue_per_vehicle_day
FROM rental_transactions JOIN sized USING (vehicle_id) WHERE rental_start_time IS NOT NULL
GROUP BY vehicle_type, rental_month, listed_vehicles
