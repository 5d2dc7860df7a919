-- Each landed file's header against the expected columns.
WITH headers AS (
    SELECT file_name, arg_min(line_text, line_no) AS header,
        [lower(trim(name, ' ')) FOR name IN string_split(header, ',')] AS names
    FROM rental_file_lines GROUP BY file_name
),
compared AS (
    SELECT *, ['rental_id', 'user_id', 'vehicle_id', 'pickup_location', 'dropoff_location',
        'rental_start_time', 'rental_end_time', 'total_amount'] AS expected
    FROM headers
)
SELECT file_name,
    coalesce(array_to_string([name FOR name IN expected IF name NOT IN names], ','), '') AS missing_columns,
    coalesce(array_to_string([name FOR name IN names IF name NOT IN expected], ','), '') AS unexpected_columns,
    names = expected AS exact_layout,
    (SELECT count(*) FROM rental_file_lines AS line
     WHERE line.file_name = compared.file_name AND line_text NOT IN ('', header)) AS data_lines
FROM compared
