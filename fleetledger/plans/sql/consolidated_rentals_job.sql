-- The best valid record of each rental over the three feeds, with the number of its valid records.
WITH forms AS (
    SELECT unnest(['rental_id', 'user_id', 'vehicle_id', 'pickup_location', 'dropoff_location']) AS column_name,
        '[0-9]{1,18}' AS form
    UNION ALL
    SELECT unnest(['rental_start_time', 'rental_end_time']),
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?'
    UNION ALL
    SELECT 'total_amount', '-?[0-9]+([.][0-9]+)?'
),
headers AS (
    SELECT file_name, arg_min(line_text, line_no) AS header,
        [lower(trim(name, ' ')) FOR name IN string_split(header, ',')] AS names
    FROM rental_file_lines GROUP BY file_name
),
sound_lines AS (
    SELECT file_name, line_no, names, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM rental_file_lines JOIN headers USING (file_name)
    WHERE line_text NOT IN ('', header) AND len(fields) = len(names)
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
),
cells AS (
    SELECT 'files' AS feed, file_name, line_no, column_name, fields[list_position(names, column_name)] AS field,
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS raw
    FROM (SELECT *, unnest((SELECT list(column_name) FROM forms)) AS column_name FROM sound_lines)
    UNION ALL BY NAME
    SELECT 'uploads' AS feed, row_id, column_name, raw
    FROM rental_uploads UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_id, upload_date))))
),
gathered AS (
    SELECT feed, row_id, file_name, line_no, map(list(column_name), list(trim(raw, ' '))) AS value
    FROM cells JOIN forms USING (column_name)
    WHERE regexp_full_match(trim(raw, ' '), form) AND trim(raw, ' ') NOT LIKE '0000-%' GROUP BY ALL
),
records AS (
    SELECT feed, row_id, file_name, line_no,
        value['rental_id']::BIGINT AS rental_id,
        value['user_id']::BIGINT AS user_id,
        value['vehicle_id']::BIGINT AS vehicle_id,
        value['pickup_location']::BIGINT AS pickup_location,
        value['dropoff_location']::BIGINT AS dropoff_location,
        try_cast(value['rental_start_time'] AS TIMESTAMP) AS rental_start_time,
        try_cast(value['rental_end_time'] AS TIMESTAMP) AS rental_end_time,
        value['total_amount']::DOUBLE AS total_amount
    FROM gathered
    UNION ALL BY NAME
    SELECT 'transactions' AS feed, * FROM rental_transactions
)
SELECT rental_id, user_id, vehicle_id, pickup_location, dropoff_location,
    rental_start_time, rental_end_time, total_amount, feed, count(*) OVER (PARTITION BY rental_id) AS copies
FROM records
WHERE COLUMNS('rental_id|user_id|vehicle_id|pickup_location|total_amount') IS NOT NULL
    AND rental_end_time >= rental_start_time
QUALIFY row_number() OVER (
    PARTITION BY rental_id
    ORDER BY list_position(['transactions', 'uploads', 'files'], feed),
        received_at DESC, row_id DESC, file_name DESC, line_no DESC,
        user_id DESC, vehicle_id DESC, pickup_location DESC, dropoff_location DESC NULLS LAST,
        rental_start_time DESC, rental_end_time DESC, total_amount DESC
) = 1
