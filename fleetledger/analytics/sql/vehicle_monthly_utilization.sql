-- The stretches between a vehicle's pickups and returns in which it was out, summed per month.
WITH changes AS (
    SELECT vehicle_id, unnest([rental_start_time, rental_end_time]) AS instant, unnest([1, -1]) AS change
    FROM rental_transactions WHERE vehicle_id IS NOT NULL AND rental_end_time > rental_start_time
),
stretches AS (
    SELECT *, sum(change) OVER timeline AS rentals_out, lead(instant) OVER timeline AS next_instant
    FROM changes WINDOW timeline AS (PARTITION BY vehicle_id ORDER BY instant)
),
busy AS (
    SELECT *, unnest(range(date_trunc('month', instant)::TIMESTAMP, next_instant, INTERVAL 1 MONTH)) AS month
    FROM stretches WHERE rentals_out > 0 AND next_instant > instant
)
SELECT vehicle_id, strftime(month, '%Y-%m') AS rental_month,
    sum(date_diff('microsecond', greatest(instant, month), least(next_instant, month + INTERVAL 1 MONTH))) / 3600e6
        AS busy_hours,
    busy_hours / (24 * day(last_day(month))) AS utilization
FROM busy GROUP BY vehicle_id, month
