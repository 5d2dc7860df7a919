-- The narrowest type of each column of each landed file.
WITH headers AS (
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
named AS (
    SELECT file_name, generate_subscripts(names, 1) AS column_position, unnest(names) AS column_name FROM headers
),
quoted AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS field
    FROM records WHERE NOT malformed
),
cells AS (
    SELECT file_name, column_position,
        nullif(trim(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ' '), '') AS text
    FROM quoted
)
SELECT file_name, column_position::INTEGER AS column_position, column_name, CASE
    WHEN bool_and(regexp_full_match(text, '-?[0-9]{1,18}')) THEN 'bigint'
    WHEN bool_and(regexp_full_match(text, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
    WHEN bool_and(coalesce(year(try_cast(text AS TIMESTAMP)), 0) >= 1
        AND regexp_full_match(
            text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?'))
        THEN 'timestamp'
    ELSE 'string' END AS inferred_type,
    count(text) AS value_count
FROM named LEFT JOIN (FROM cells WHERE text IS NOT NULL) USING (file_name, column_position) GROUP BY ALL
