-- Monthly revenue against one and twelve months earlier.
WITH months AS (
    SELECT pickup_location, date_trunc('month', rental_start_time) AS month, coalesce(sum(total_amount), 0) AS revenue
    FROM rental_transactions WHERE pickup_location IS NOT NULL AND rental_start_time IS NOT NULL GROUP BY ALL
)
SELECT this.pickup_location, strftime(this.month, '%Y-%m') AS rental_month, this.revenue,
    last_month.revenue AS previous_month_revenue, last_year.revenue AS previous_year_revenue,
    CASE WHEN last_month.revenue > 0.005 THEN this.revenue / last_month.revenue END AS month_ratio,
    CASE WHEN last_year.revenue > 0.005 THEN this.revenue / last_year.revenue END AS year_ratio
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.pickup_location = this.pickup_location AND last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.pickup_location = this.pickup_location AND last_year.month = this.month - INTERVAL 1 YEAR
