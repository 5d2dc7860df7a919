"""KPI queries over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetledger.kpis import daily, facts, locations, users, vehicles
from fleetledger.sources.tables import Source, read_rentals, read_table


def _select_location_kpis(
    spark: SparkSession, source: Source, *metrics: str
) -> DataFrame:
    return locations.location_figures(read_rentals(spark, source)).select(
        "pickup_location", *metrics
    )


def _select_daily_kpis(spark: SparkSession, source: Source, *metrics: str) -> DataFrame:
    return daily.day_figures(read_rentals(spark, source)).select(
        "rental_date", *metrics
    )


def _select_user_kpis(spark: SparkSession, source: Source, *metrics: str) -> DataFrame:
    return users.user_figures(read_rentals(spark, source)).select("user_id", *metrics)


def location_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, count, amount, vehicle and duration metrics per pickup location."""
    return locations.location_kpis(read_rentals(spark, source))


def revenue_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue per pickup location."""
    return _select_location_kpis(spark, source, "total_revenue")


def transactions_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions per pickup location."""
    return _select_location_kpis(spark, source, "total_transactions")


def amount_stats_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average, maximum and minimum transaction amount per pickup location."""
    return _select_location_kpis(
        spark, source, "avg_transaction", "max_transaction", "min_transaction"
    )


def unique_vehicles_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact distinct vehicle count per pickup location."""
    return _select_location_kpis(spark, source, "unique_vehicles")


def duration_revenue_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue and rental hours per pickup location."""
    return _select_location_kpis(
        spark, source, "total_revenue", "total_hours"
    ).withColumnsRenamed(
        {
            "total_revenue": "total_revenue_by_location",
            "total_hours": "total_rental_duration_by_location",
        }
    )


def avg_duration_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return total and average rental hours per pickup location."""
    return _select_location_kpis(
        spark, source, "timed_rentals", "total_hours", "avg_hours"
    )


def daily_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction count and revenue per day, with the global minimum and maximum amounts."""
    return daily.daily_kpis(read_rentals(spark, source))


def transactions_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions per start date."""
    return _select_daily_kpis(spark, source, "total_transactions")


def revenue_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue per start date."""
    return _select_daily_kpis(spark, source, "total_revenue")


def daily_location_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return transactions, revenue and users by date and location, with each location's days ranked by revenue."""
    return daily.daily_location_kpis(read_rentals(spark, source))


def avg_transaction_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average amount over all rentals, with count, revenue, minimum and maximum."""
    return daily.overall_kpis(read_rentals(spark, source))


def global_amount_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum and minimum transaction amount over all rentals."""
    return avg_transaction_value(spark, source).select(
        "max_transaction_amount", "min_transaction_amount"
    )


def user_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return total spend and average rental duration in seconds per user."""
    return users.user_metrics(read_rentals(spark, source))


def user_engagement_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction count, revenue and the maximum and minimum amount per user."""
    return _select_user_kpis(
        spark, source, "total_transactions", "total_revenue", "max_spend", "min_spend"
    )


def amount_stats_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum, minimum and average transaction amount per user."""
    return _select_user_kpis(spark, source, "max_spend", "min_spend", "avg_spend").toDF(
        "user_id",
        "max_transaction_amount",
        "min_transaction_amount",
        "avg_transactions_amount",
    )


def rental_hours_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return total rental hours per user."""
    return _select_user_kpis(spark, source, "timed_rentals", "total_rental_hours")


def transactions_per_user_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count transactions per user and start date."""
    return users.transactions_per_user_day(read_rentals(spark, source))


def user_day_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction counts per user and day, with the day's total revenue and the user's lifetime metrics."""
    return users.user_day_kpis(read_rentals(spark, source))


def kpi_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct dates and users in the user-day table."""
    return users.user_day_coverage(read_rentals(spark, source))


def duration_by_vehicle_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return total and average rental hours per vehicle type."""
    return vehicles.duration_by_vehicle_type(
        read_rentals(spark, source), read_table(spark, source, "vehicles")
    )


def vehicle_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every vehicle in the vehicles table by revenue within its type."""
    return vehicles.vehicle_performance(
        read_rentals(spark, source), read_table(spark, source, "vehicles")
    )


def fleet_yield_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per fleet vehicle per day, by vehicle type and month."""
    return vehicles.fleet_yield(
        read_rentals(spark, source), read_table(spark, source, "vehicles")
    )


def service_yield_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per in-service vehicle-day, by vehicle type and month."""
    tables = ("rental_transactions", "vehicles", "vehicle_service_periods")
    return vehicles.service_yield(
        *(read_table(spark, source, table) for table in tables)
    )


def rental_dates_and_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rental record's start date and its duration in seconds and hours."""
    enriched_rentals = facts.with_date_and_duration(read_rentals(spark, source))
    return enriched_rentals.select(
        "rental_id", "rental_date", "duration_seconds", "duration_hours"
    )
