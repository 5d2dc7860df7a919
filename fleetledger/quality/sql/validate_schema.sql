-- Missing, readable and unreadable values per rental field.
WITH forms AS (
    SELECT unnest(['rental_id', 'user_id', 'vehicle_id', 'pickup_location', 'dropoff_location']) AS column_name,
        'bigint' AS expected_type, '[0-9]{1,18}' AS form
    UNION ALL
    SELECT unnest(['rental_start_time', 'rental_end_time']), 'timestamp',
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?'
    UNION ALL
    SELECT 'total_amount', 'double', '-?[0-9]+([.][0-9]+)?'
),
cells AS (
    SELECT row_id, upload_date, column_name, nullif(trim(raw, ' '), '') AS text
    FROM rental_uploads UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_id, upload_date))))
),
judged AS (
    SELECT *, CASE
        WHEN text IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(text, form) THEN 'unreadable'
        WHEN expected_type = 'timestamp' AND coalesce(year(try_cast(text AS TIMESTAMP)), 0) < 1 THEN 'unreadable'
        ELSE 'readable' END AS verdict
    FROM cells JOIN forms USING (column_name)
)
SELECT column_name, expected_type,
    count(*) FILTER (verdict = 'missing') AS missing_values,
    count(*) FILTER (verdict = 'readable') AS readable_values,
    count(*) FILTER (verdict = 'unreadable') AS unreadable_values
FROM forms LEFT JOIN judged USING (column_name, expected_type) GROUP BY ALL
