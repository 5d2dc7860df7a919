-- The columns, types and row counts of the four inputs.
WITH described AS (
    SELECT 'rental_transactions' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
        (SELECT count(*) FROM rental_transactions) AS row_count
    FROM (DESCRIBE rental_transactions)
    UNION ALL
    SELECT 'users' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
        (SELECT count(*) FROM users) AS row_count
    FROM (DESCRIBE users)
    UNION ALL
    SELECT 'vehicles' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
        (SELECT count(*) FROM vehicles) AS row_count
    FROM (DESCRIBE vehicles)
    UNION ALL
    SELECT 'locations' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
        (SELECT count(*) FROM locations) AS row_count
    FROM (DESCRIBE locations)
)
SELECT table_name, column_position::INTEGER AS column_position, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type) END AS data_type,
    row_count
FROM described
