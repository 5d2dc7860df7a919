-- The three top-five reports as one list.
WITH candidates AS (
    SELECT 'days' AS report, NULL::BIGINT AS id, strftime(rental_start_time, '%Y-%m-%d') AS entity,
        sum(total_amount) AS amount
    FROM rental_transactions WHERE rental_start_time IS NOT NULL GROUP BY entity
    UNION ALL
    SELECT 'users', user_id, user_id::VARCHAR, sum(total_amount) FROM rental_transactions GROUP BY user_id
    UNION ALL
    SELECT 'locations', pickup_location, pickup_location::VARCHAR,
        max(total_amount) FILTER (pickup_location IS NOT NULL)
    FROM rental_transactions GROUP BY pickup_location
)
SELECT report,
    row_number() OVER (PARTITION BY report ORDER BY round(amount, 2) DESC NULLS LAST, id NULLS LAST, entity)::INTEGER
        AS place,
    entity, amount
FROM candidates QUALIFY place <= 5
