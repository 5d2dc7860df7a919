-- Every record of the landed files, typed by its own file's header.
WITH forms AS (
    SELECT unnest(['rental_id', 'user_id', 'vehicle_id', 'pickup_location', 'dropoff_location']) AS column_name,
        'bigint' AS expected_type, '[0-9]{1,18}' AS form
    UNION ALL
    SELECT unnest(['rental_start_time', 'rental_end_time']), 'timestamp',
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?'
    UNION ALL
    SELECT 'total_amount', 'double', '-?[0-9]+([.][0-9]+)?'
),
headers AS (
    SELECT file_name, arg_min(line_text, line_no) AS header,
        [lower(trim(name, ' ')) FOR name IN string_split(header, ',')] AS names
    FROM rental_file_lines GROUP BY file_name
),
records AS (
    SELECT file_name, line_no, names,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
        NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') OR len(fields) <> len(names) AS malformed
    FROM rental_file_lines JOIN headers USING (file_name) WHERE line_text NOT IN ('', header)
),
cells AS (
    SELECT file_name, line_no, malformed, column_name,
        CASE WHEN NOT malformed THEN fields[list_position(names, column_name)] END AS field,
        nullif(trim(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ' '), '') AS text
    FROM (SELECT *, unnest((SELECT list(column_name) FROM forms)) AS column_name FROM records)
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
    SELECT file_name, line_no, malformed,
        map(list(column_name), list(CASE WHEN verdict = 'readable' THEN text END)) AS value
    FROM judged GROUP BY ALL
),
typed AS (
    SELECT file_name, line_no, malformed,
        value['rental_id']::BIGINT AS rental_id,
        value['user_id']::BIGINT AS user_id,
        value['vehicle_id']::BIGINT AS vehicle_id,
        value['pickup_location']::BIGINT AS pickup_location,
        value['dropoff_location']::BIGINT AS dropoff_location,
        value['rental_start_time']::TIMESTAMP AS rental_start_time,
        value['rental_end_time']::TIMESTAMP AS rental_end_time,
        value['total_amount']::DOUBLE AS total_amount
    FROM gathered
)
SELECT file_name, line_no, malformed,
    rental_id, user_id, vehicle_id, pickup_location, dropoff_location,
    rental_start_time, rental_end_time, total_amount
FROM typed
