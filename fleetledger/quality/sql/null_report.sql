-- Null and blank values in every column of the four tables.
WITH listed AS (
    SELECT 'rental_transactions' AS table_name, column_name FROM (DESCRIBE rental_transactions)
    UNION ALL SELECT 'users' AS table_name, column_name FROM (DESCRIBE users)
    UNION ALL SELECT 'vehicles' AS table_name, column_name FROM (DESCRIBE vehicles)
    UNION ALL SELECT 'locations' AS table_name, column_name FROM (DESCRIBE locations)
),
cells AS (
    SELECT 'rental_transactions' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM rental_transactions)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'users' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM users)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vehicles' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicles)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'locations' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM locations)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(text) AS null_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count,
    (null_count + blank_count) / nullif(row_count, 0) AS missing_share
FROM listed LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name
