"""KPIs per user, and per user and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions import all_not_null
from fleetledger.functions.times import (
    format_day,
    duration_seconds,
    rental_day,
    total_hours,
)
from fleetledger.kpis.daily import build_daily_table, daily_aggregations
from fleetledger.operators.skew import lookup
from fleetledger.sources.scratch import materialize


def user_aggregations() -> list[Column]:
    """Return the aggregate expressions for the published user table. Average duration is in seconds, not hours."""
    return [
        F.sum("total_amount").alias("total_spent"),
        F.avg(duration_seconds()).alias("avg_rental_duration"),
    ]


def user_metrics(rentals: DataFrame) -> DataFrame:
    """Build the published user table of total spend and average rental duration. Null user IDs form one row."""
    return rentals.groupBy("user_id").agg(*user_aggregations())


def build_daily_and_user_tables(rentals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the published daily and user tables in a single scan, which halves the cost of parsing CSV input."""
    aggregates = materialize(
        rentals.withColumn("rental_date", rental_day())
        .groupingSets([["rental_date"], ["user_id"]], "rental_date", "user_id")
        .agg(
            (F.grouping("user_id") == 0).alias("is_user"),
            *daily_aggregations(),
            *user_aggregations()
        )
    )
    users = aggregates.filter(F.col("is_user")).select(
        "user_id", "total_spent", "avg_rental_duration"
    )
    return build_daily_table(aggregates.filter(~F.col("is_user"))), users


def user_figures(rentals: DataFrame) -> DataFrame:
    """Compute all engagement metrics per user, including the null group. Spark prunes unselected aggregates."""
    return rentals.groupBy("user_id").agg(
        F.count("rental_id").alias("total_transactions"),
        F.sum("total_amount").alias("total_revenue"),
        F.max("total_amount").alias("max_spend"),
        F.min("total_amount").alias("min_spend"),
        F.avg("total_amount").alias("avg_spend"),
        F.count(duration_seconds()).alias("timed_rentals"),
        total_hours().alias("total_rental_hours"),
    )


def rentals_with_user_and_day(rentals: DataFrame) -> DataFrame:
    """Filter to rentals with a non-null user ID and start time, and add the start date as ``day``."""
    return rentals.filter(all_not_null("user_id", "rental_start_time")).withColumn(
        "day", rental_day()
    )


def transactions_per_user_day(rentals: DataFrame) -> DataFrame:
    """Count transactions per user and start date, including null users and dates."""
    counts = rentals.groupBy("user_id", rental_day().alias("rental_date")).agg(
        F.count("rental_id").alias("total_transactions")
    )
    return counts.withColumn("rental_date", format_day("rental_date"))


def user_day_kpis(rentals: DataFrame) -> DataFrame:
    """Compute transaction counts per user and day, with the day's total revenue and the user's lifetime metrics.

    Rentals are pre-aggregated by user and day to limit skew, so each window partition has at most one row per date.
    Rentals with a null start time produce no output row but are included in the lifetime metrics.
    """
    seconds = duration_seconds().cast("double")
    rentals_with_day = rentals.withColumn("day", rental_day())
    user_day_totals = (
        rentals_with_day.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "day")
        .agg(
            F.count("rental_id").alias("total_transactions"),
            F.max("total_amount").alias("largest"),
            F.min("total_amount").alias("smallest"),
            F.sum("total_amount").alias("spent"),
            F.count("total_amount").alias("priced"),
            F.sum(seconds).alias("seconds"),
            F.count(seconds).alias("timed"),
        )
    )
    user_window = Window.partitionBy("user_id")
    lifetime_metrics = {
        "max_transaction_amount": F.max("largest").over(user_window),
        "min_transaction_amount": F.min("smallest").over(user_window),
        "avg_transactions_amount": F.try_divide(
            F.sum("spent").over(user_window), F.sum("priced").over(user_window)
        ),
        "total_spent": F.sum("spent").over(user_window),
        "avg_rental_duration": F.try_divide(
            F.sum("seconds").over(user_window), F.sum("timed").over(user_window)
        ),
    }
    user_day_metrics = user_day_totals.withColumns(lifetime_metrics).filter(
        F.col("day").isNotNull()
    )
    daily_revenue = rentals_with_day.groupBy("day").agg(
        F.sum("total_amount").alias("total_revenue")
    )
    return lookup(
        user_day_metrics, daily_revenue, "day", key_source=rentals_with_day
    ).select(
        "user_id",
        format_day("day").alias("rental_date"),
        "total_transactions",
        "total_revenue",
        *lifetime_metrics
    )


def user_day_coverage(rentals: DataFrame) -> DataFrame:
    """Count the distinct dates and users in :func:`user_day_kpis` without building that table."""
    return rentals_with_user_and_day(rentals).agg(
        F.count_distinct("day").alias("distinct_rental_dates"),
        F.count_distinct("user_id").alias("distinct_user_ids"),
    )
