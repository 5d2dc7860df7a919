-- What each KPI table should hold of the source, and what it leaves out.
WITH totals AS (
    SELECT coalesce(sum(total_amount), 0) AS revenue, count(rental_id) AS transactions,
        coalesce(sum(total_amount) FILTER (rental_start_time IS NULL), 0) AS undated_revenue,
        count(rental_id) FILTER (rental_start_time IS NULL) AS undated_transactions,
        count(rental_id) FILTER (pickup_location IS NULL) AS unplaced_transactions
    FROM rental_transactions
),
checks AS (
    SELECT 'location_kpis' AS kpi_table, 'revenue' AS metric, revenue AS source_total, 0 AS left_out FROM totals
    UNION ALL SELECT 'location_kpis', 'transactions', transactions, unplaced_transactions FROM totals
    UNION ALL SELECT 'user_transaction_kpis', 'revenue', revenue, undated_revenue FROM totals
    UNION ALL SELECT 'user_transaction_kpis', 'transactions', transactions, undated_transactions FROM totals
    UNION ALL SELECT 'user_metrics', 'revenue', revenue, 0 FROM totals
)
SELECT kpi_table, metric, source_total, source_total - left_out AS published_total, left_out FROM checks
