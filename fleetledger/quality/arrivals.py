"""Deduplicate rental records and report on duplicates and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.money import HALF_A_CENT, sum_or_zero
from fleetledger.functions.times import arrival_delay_hours, format_month, rental_day
from fleetledger.sources.schemas import RENTAL_FIELDS, VERSION_FIELDS


def get_latest_versions(rentals: DataFrame) -> DataFrame:
    """Return the latest full record for each ``rental_id``, with the number of records received in ``copies``.

    Ties on arrival time are broken by field values, so the result is independent of input order. An aggregation is
    used instead of a window so that duplicates are combined map-side, even for heavily skewed keys.
    """
    latest_record = F.max(F.struct("received_at", *VERSION_FIELDS))
    return (
        rentals.filter(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(latest_record.alias("newest"), F.count("*").alias("copies"))
        .select(
            "rental_id",
            *(f"newest.{name}" for name in VERSION_FIELDS),
            "newest.received_at",
            "copies",
        )
    )


def duplicate_report(rentals: DataFrame) -> DataFrame:
    """Report duplicated rentals with their distinct version count and the revenue added by the duplicates."""
    versions = (
        rentals.filter(F.col("rental_id").isNotNull())
        .groupBy(*RENTAL_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return (
        versions.groupBy("rental_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
            (
                F.sum(F.col("total_amount") * F.col("copies")) - F.max("total_amount")
            ).alias("surplus_revenue"),
        )
        .filter(F.col("row_count") > 1)
    )


def late_arrival_report(rentals: DataFrame, late_after_hours: float = 24) -> DataFrame:
    """Report, per arrival date, the delay since rental end and the number of past days affected by late records."""
    is_late = F.col("delay") > late_after_hours
    return (
        rentals.filter(F.col("rental_end_time").isNotNull())
        .withColumn("delay", arrival_delay_hours())
        .groupBy(F.col("received_at").cast("date").alias("received_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_late).alias("late_rows"),
            F.max("delay").alias("max_delay_hours"),
            sum_or_zero(F.when(is_late, F.col("total_amount"))).alias("late_revenue"),
            F.count_distinct(F.when(is_late, rental_day())).alias("reopened_days"),
        )
    )


def completeness_by_lag(rentals: DataFrame) -> DataFrame:
    """Return cumulative records and revenue received, by start month and days since rental start.

    This shows how long a published day keeps changing and when it can be considered final. There is one row per
    lag with at least one arrival. Records timestamped before the rental start count as day 0.
    """
    lag_days = F.greatest(F.datediff("received_at", rental_day()), F.lit(0))
    totals_by_lag = (
        rentals.filter("rental_start_time IS NOT NULL")
        .groupBy(
            F.trunc(rental_day(), "month").alias("month"),
            lag_days.alias("days_after_start"),
        )
        .agg(F.count("*").alias("rows"), sum_or_zero("total_amount").alias("revenue"))
    )
    month_window = Window.partitionBy("month")
    cum_rows, cum_revenue = (
        F.sum(name).over(month_window.orderBy("days_after_start"))
        for name in ("rows", "revenue")
    )
    total_rows, total_revenue = (
        F.sum(name).over(month_window) for name in ("rows", "revenue")
    )
    return totals_by_lag.select(
        format_month("month").alias("rental_month"),
        "days_after_start",
        cum_rows.alias("rows_received"),
        cum_revenue.alias("revenue_received"),
        (cum_rows / total_rows).alias("row_share"),
        F.when(total_revenue > HALF_A_CENT, cum_revenue / total_revenue).alias(
            "revenue_share"
        ),
    )
