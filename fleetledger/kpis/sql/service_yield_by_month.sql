-- What each vehicle type earned per day in service, from a list of every such day of every vehicle.
WITH earned AS (
    SELECT vehicle_id, rental_start_time::DATE AS day, sum(total_amount) AS amount FROM rental_transactions
    WHERE vehicle_id IS NOT NULL AND rental_start_time IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT date_trunc('month', day) AS month FROM earned)
),
available AS (
    SELECT DISTINCT vehicle_id, day, true AS in_service FROM vehicle_service_periods
    JOIN calendar ON day >= in_service_date AND day < coalesce(out_of_service_date, DATE '9999-12-31')
),
fleet AS (
    SELECT DISTINCT vehicle_id, nullif(lower(trim(vehicle_type, ' ')), '') AS vehicle_type FROM vehicles
)
SELECT vehicle_type, strftime(day, '%Y-%m') AS rental_month, count(in_service) AS service_days,
    coalesce(sum(amount) FILTER (in_service), 0) AS revenue,
    coalesce(sum(amount) FILTER (in_service IS NULL), 0) AS unaccounted_revenue,
    revenue / nullif(service_days, 0) AS revenue_per_service_day
FROM earned FULL JOIN available USING (vehicle_id, day) LEFT JOIN fleet USING (vehicle_id)
GROUP BY vehicle_type, rental_month
