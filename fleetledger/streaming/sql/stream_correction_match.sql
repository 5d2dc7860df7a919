-- Every correction with the records that it amends, if any.
SELECT correction_id, correction.rental_id, change_type, correction.total_amount AS new_amount,
    received_at, record.total_amount AS old_amount
FROM (SELECT DISTINCT * FROM rental_corrections) AS correction
LEFT JOIN rental_transactions AS record ON record.rental_id = correction.rental_id
    AND received_at BETWEEN changed_at - INTERVAL 30 DAYS AND changed_at + INTERVAL 1 DAY
