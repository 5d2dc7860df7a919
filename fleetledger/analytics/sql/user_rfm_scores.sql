-- Scores from the number of users with a strictly worse value.
WITH figures AS (
    SELECT user_id,
        (max(max(rental_start_time::DATE)) OVER () - max(rental_start_time::DATE))::INTEGER AS recency_days,
        count(rental_id) AS frequency, coalesce(sum(total_amount), 0) AS monetary
    FROM rental_transactions WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY round(monetary * 100)::BIGINT) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM figures
