-- Transactions, revenue and extreme amounts per user.
SELECT user_id, count(rental_id) AS total_transactions, sum(total_amount) AS total_revenue,
    max(total_amount) AS max_spend, min(total_amount) AS min_spend
FROM rental_transactions GROUP BY ALL
