-- Figures per pickup location; the null location finds no partner in the join and keeps only its revenue.
WITH timed AS (
    SELECT *,
        date_diff('second', date_trunc('second', rental_start_time), date_trunc('second', rental_end_time)) AS seconds
    FROM rental_transactions
),
revenue AS (
    SELECT pickup_location, sum(total_amount) AS total_revenue FROM timed GROUP BY ALL
),
figures AS (
    SELECT pickup_location, count(rental_id) AS total_transactions, avg(total_amount) AS avg_transaction,
        max(total_amount) AS max_transaction, min(total_amount) AS min_transaction,
        count(DISTINCT vehicle_id) AS unique_vehicles, sum(total_amount) AS total_revenue_by_location,
        sum(seconds / 3600) AS total_rental_duration_by_location
    FROM timed GROUP BY ALL
)
SELECT * FROM revenue LEFT JOIN figures USING (pickup_location)
