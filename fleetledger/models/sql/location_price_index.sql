-- Ten alternating fits of vehicle and location effects over the single rentals.
WITH RECURSIVE timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
),
priced AS (
    SELECT vehicle_id, pickup_location, ln(total_amount / (seconds / 3600)) AS rate, rate - avg(rate) OVER () AS y
    FROM timed WHERE vehicle_id IS NOT NULL AND pickup_location IS NOT NULL AND total_amount > 0 AND seconds > 0
),
effects AS (
    SELECT DISTINCT 0 AS sweep, pickup_location, 0::DOUBLE AS effect FROM priced
    UNION ALL
    SELECT sweep + 1, pickup_location, avg(y - vehicle_effect)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY vehicle_id) AS vehicle_effect
        FROM priced JOIN effects USING (pickup_location) WHERE sweep < 10
    ) GROUP BY ALL
)
SELECT pickup_location, count(*) AS rentals, exp(avg(y)) AS raw_index, exp(any_value(effect)) AS adjusted_index
FROM priced JOIN effects USING (pickup_location) WHERE sweep = 10 GROUP BY ALL
