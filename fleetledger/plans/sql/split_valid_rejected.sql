-- Every uploaded row, typed, with the reason for its rejection if there is one.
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
),
gathered AS (
    SELECT row_id, upload_date,
        map(list(column_name), list(CASE WHEN verdict = 'readable' THEN text END)) AS value,
        map(list(column_name), list(nullif(verdict, 'readable') || '_' || column_name)) AS fault
    FROM judged GROUP BY ALL
),
typed AS (
    SELECT row_id, upload_date, fault,
        value['rental_id']::BIGINT AS rental_id,
        value['user_id']::BIGINT AS user_id,
        value['vehicle_id']::BIGINT AS vehicle_id,
        value['pickup_location']::BIGINT AS pickup_location,
        value['dropoff_location']::BIGINT AS dropoff_location,
        value['rental_start_time']::TIMESTAMP AS rental_start_time,
        value['rental_end_time']::TIMESTAMP AS rental_end_time,
        value['total_amount']::DOUBLE AS total_amount
    FROM gathered
),
checked AS (
    SELECT * EXCLUDE (fault), coalesce(
        fault['rental_id'], fault['user_id'], fault['vehicle_id'], fault['pickup_location'],
        fault['rental_start_time'], fault['rental_end_time'], fault['total_amount'],
        CASE WHEN rental_end_time < rental_start_time THEN 'end_before_start' END) AS reject_reason
    FROM typed
)
SELECT row_id, reject_reason IS NULL AS is_valid, reject_reason,
    rental_id, user_id, vehicle_id, pickup_location, dropoff_location,
    rental_start_time, rental_end_time, total_amount
FROM checked
