-- The columns and row counts of the three registered KPI tables.
WITH registered AS (
    SELECT 'location_kpis_parquet' AS table_name, count(*) AS row_count,
        ['pickup_location', 'total_revenue', 'total_transactions', 'avg_transaction', 'max_transaction',
         'min_transaction', 'unique_vehicles', 'total_revenue_by_location', 'total_rental_duration_by_location']
            AS names
    FROM (SELECT DISTINCT pickup_location FROM rental_transactions)
    UNION ALL
    SELECT 'user_transaction_kpis_parquet', count(DISTINCT rental_start_time::DATE),
        ['rental_date', 'total_transactions', 'total_revenue', 'max_transaction_amount', 'min_transaction_amount']
    FROM rental_transactions
    UNION ALL
    SELECT 'user_metrics_parquet', count(*), ['user_id', 'total_spent', 'avg_rental_duration']
    FROM (SELECT DISTINCT user_id FROM rental_transactions)
)
SELECT table_name, column_position, column_name, CASE
    WHEN column_name IN ('pickup_location', 'user_id', 'total_transactions', 'unique_vehicles') THEN 'bigint'
    WHEN column_name = 'rental_date' THEN 'string'
    ELSE 'double' END AS data_type,
    row_count
FROM (SELECT *, generate_subscripts(names, 1)::INTEGER AS column_position, unnest(names) AS column_name FROM registered)
