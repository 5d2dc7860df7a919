-- Revenue per pickup location.
SELECT pickup_location, sum(total_amount) AS total_revenue
FROM rental_transactions GROUP BY ALL
