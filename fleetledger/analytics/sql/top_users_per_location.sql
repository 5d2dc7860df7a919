-- The five highest-spending users per location.
WITH spending AS (
    SELECT pickup_location, user_id, sum(total_amount) AS total_spent FROM rental_transactions
    WHERE pickup_location IS NOT NULL AND user_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
)
SELECT pickup_location,
    row_number() OVER (PARTITION BY pickup_location ORDER BY round(total_spent, 2) DESC, user_id)::INTEGER AS place,
    user_id, full_name, total_spent
FROM spending LEFT JOIN users USING (user_id) QUALIFY place <= 5
