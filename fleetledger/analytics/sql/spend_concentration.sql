-- Users by spending, with their cumulative share.
WITH spending AS (
    SELECT user_id, round(sum(total_amount) * 100)::BIGINT AS cents
    FROM rental_transactions WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, cents / 100 AS total_spent, rank() OVER (ORDER BY cents DESC) AS spend_rank,
    sum(cents) OVER (ORDER BY cents DESC) / sum(cents) OVER () AS cumulative_share
FROM spending WHERE cents > 0
