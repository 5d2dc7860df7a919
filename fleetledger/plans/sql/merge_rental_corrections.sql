-- The rentals with every deciding correction applied.
WITH deciding AS (
    SELECT * FROM rental_corrections
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY changed_at DESC, correction_id DESC) = 1
)
SELECT * EXCLUDE (received_at), NULL::BIGINT AS correction_id
FROM rental_transactions ANTI JOIN deciding USING (rental_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, changed_at) FROM deciding WHERE change_type <> 'delete'
