-- The days that the corrections change.
WITH deciding AS (
    SELECT * FROM rental_corrections
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC, correction_id DESC) = 1
),
corrected AS (
    SELECT * EXCLUDE (received_at), NULL::BIGINT AS correction_id
    FROM rental_transactions ANTI JOIN deciding USING (rental_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_type, changed_at) FROM deciding WHERE change_type <> 'delete'
)
SELECT strftime(rental_start_time, '%Y-%m-%d') AS rental_date,
    count(rental_id) FILTER (side = 'before') AS transactions_before,
    count(rental_id) FILTER (side = 'after') AS transactions_after,
    coalesce(sum(total_amount) FILTER (side = 'before'), 0) AS revenue_before,
    coalesce(sum(total_amount) FILTER (side = 'after'), 0) AS revenue_after
FROM (SELECT *, 'before' AS side FROM rental_transactions UNION ALL BY NAME SELECT *, 'after' AS side FROM corrected)
WHERE rental_start_time IS NOT NULL GROUP BY 1
HAVING transactions_before <> transactions_after OR abs(revenue_before - revenue_after) > 0.005
