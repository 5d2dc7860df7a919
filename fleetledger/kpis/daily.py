"""Daily and overall rental KPIs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.money import cents
from fleetledger.functions.times import format_day, rental_day


def daily_aggregations() -> list[Column]:
    """Return the aggregate expressions for the daily table."""
    return [
        F.count("rental_id").alias("total_transactions"),
        F.sum("total_amount").alias("total_revenue"),
        F.max("total_amount").alias("max_transaction_amount"),
        F.min("total_amount").alias("min_transaction_amount"),
    ]


def day_figures(rentals: DataFrame) -> DataFrame:
    """Compute transaction count, revenue and min/max amounts per start date. Null dates form their own group."""
    daily_totals = rentals.groupBy(rental_day().alias("rental_date")).agg(
        *daily_aggregations()
    )
    return daily_totals.withColumn("rental_date", format_day("rental_date"))


def build_daily_table(daily_totals: DataFrame) -> DataFrame:
    """Build the published table from :func:`day_figures`: non-null dates only, each with the global min/max amounts.

    The unpartitioned window holds one row per date, so its size depends on the number of dates, not of rentals.
    """
    global_window = Window.partitionBy()
    return daily_totals.select(
        format_day("rental_date").alias("rental_date"),
        "total_transactions",
        "total_revenue",
        F.max("max_transaction_amount")
        .over(global_window)
        .alias("max_transaction_amount"),
        F.min("min_transaction_amount")
        .over(global_window)
        .alias("min_transaction_amount"),
    ).filter(F.col("rental_date").isNotNull())


def daily_kpis(rentals: DataFrame) -> DataFrame:
    """Build the published daily table in one scan. Rentals with a null start time only affect the global min/max."""
    return build_daily_table(day_figures(rentals))


def overall_kpis(rentals: DataFrame) -> DataFrame:
    """Compute summary KPIs over all rentals. The result always has exactly one row."""
    return rentals.agg(
        F.count("rental_id").alias("total_transactions"),
        F.count("total_amount").alias("priced_rows"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_transaction_value"),
        F.max("total_amount").alias("max_transaction_amount"),
        F.min("total_amount").alias("min_transaction_amount"),
    )


def daily_location_kpis(rentals: DataFrame) -> DataFrame:
    """Compute transactions, revenue and users by date and location; ``day_rank`` 1 is a location's top revenue day."""
    daily_location_totals = (
        rentals.filter(F.col("rental_start_time").isNotNull())
        .groupBy(rental_day().alias("rental_date"), "pickup_location")
        .agg(
            F.count("rental_id").alias("total_transactions"),
            F.sum("total_amount").alias("total_revenue"),
            F.count_distinct("user_id").alias("unique_users"),
        )
    )
    rank_window = Window.partitionBy("pickup_location").orderBy(
        cents("total_revenue").desc_nulls_last()
    )
    day_rank = F.when(
        F.col("total_revenue").isNotNull(), F.rank().over(rank_window).cast("long")
    )
    return daily_location_totals.withColumns(
        {"rental_date": format_day("rental_date"), "day_rank": day_rank}
    )
