-- Named location figures, once for each exported copy.
WITH figures AS (
    SELECT location_id, location_name, city, count(rental_id) AS total_transactions, sum(total_amount) AS total_revenue
    FROM locations LEFT JOIN rental_transactions ON pickup_location = location_id GROUP BY ALL
)
SELECT unnest([true, false]) AS has_header, * FROM figures
