"""Revenue analytics by location and time period."""

from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.money import HALF_A_CENT, sum_or_zero
from fleetledger.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    format_day,
    ends_after_start,
    epoch_micros,
    format_month,
    month_number,
    period_number,
)
from fleetledger.kpis.facts import priced_rentals
from fleetledger.kpis.locations import rentals_with_location_and_day
from fleetledger.operators.quantiles import percentiles
from fleetledger.operators.skew import lookup

_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}

# The location hierarchy from coarsest to finest, and the number of levels each rollup grain groups by.
_HIERARCHY = ("region_name", "city", "pickup_location")
_GRAINS = {"all": 0, "region": 1, "city": 2, "location": 3}


def regional_rollup(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue and exact distinct users per location, city, region and overall.

    ``rollup`` would shuffle every user once per grain. Instead, rentals are pre-aggregated by user and location and
    repartitioned by user, so users can be deduplicated for all four grains within each partition.
    """
    user_location_totals = rentals.groupBy("pickup_location", "user_id").agg(
        F.count("rental_id").alias("total_transactions"),
        F.sum("total_amount").alias("total_revenue"),
    )
    location_dim = locations.selectExpr(
        "location_id AS pickup_location", "region_name", "city"
    )

    def build_grouping_key(grain: str, depth: int) -> Column:
        columns = (
            name if level < depth else f"NULL AS {name}"
            for level, name in enumerate(_HIERARCHY)
        )
        return F.expr(f"struct('{grain}' AS grain, {', '.join(columns)})")

    metric_cols = ("total_transactions", "total_revenue")
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    return (
        lookup(
            user_location_totals, location_dim, "pickup_location", key_source=rentals
        )
        .repartition("user_id")
        .select(
            "user_id",
            *metric_cols,
            F.inline(F.array(*starmap(build_grouping_key, _GRAINS.items()))),
        )
        .groupBy("user_id", "grain", *_HIERARCHY)
        .agg(*sum_exprs)
        .groupBy("grain", *_HIERARCHY)
        .agg(*sum_exprs, F.count("user_id").alias("unique_users"))
    )


def monthly_growth(rentals: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios per location. A missing prior month yields null."""
    monthly_revenue = (
        rentals_with_location_and_day(rentals)
        .groupBy("pickup_location", F.trunc("day", "month").alias("month"))
        .agg(sum_or_zero("total_amount").alias("revenue"))
        .withColumn("number", month_number("month"))
    )
    location_window = Window.partitionBy("pickup_location").orderBy("number")
    prev_month, prev_year = (
        F.max("revenue").over(location_window.rangeBetween(-lag, -lag))
        for lag in (1, 12)
    )

    def compute_ratio(prev_revenue: Column) -> Column:
        return F.when(prev_revenue > HALF_A_CENT, F.col("revenue") / prev_revenue)

    return monthly_revenue.select(
        "pickup_location",
        format_month("month").alias("rental_month"),
        "revenue",
        prev_month.alias("previous_month_revenue"),
        prev_year.alias("previous_year_revenue"),
        compute_ratio(prev_month).alias("month_ratio"),
        compute_ratio(prev_year).alias("year_ratio"),
    )


def revenue_bridge(rentals: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in each location's revenue from priced rentals.

    Revenue is rental count * hours per rental * hourly rate. Varying these factors in sequence gives the
    ``volume_effect``, ``length_effect`` and ``rate_effect``, which sum to the total change.
    """
    yearly_totals = (
        priced_rentals(rentals_with_location_and_day(rentals))
        .groupBy("pickup_location", F.year("day").alias("rental_year"))
        .agg(
            F.count("*").alias("n"),
            F.sum("duration_hours").alias("hours"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    prev_row = F.lag(F.struct(*yearly_totals.columns)).over(
        Window.partitionBy("pickup_location").orderBy("rental_year")
    )
    return (
        yearly_totals.withColumn("was", prev_row)
        .filter("was.rental_year = rental_year - 1")
        .selectExpr(
            "pickup_location",
            "rental_year",
            "was.revenue AS previous_revenue",
            "revenue",
            "(n - was.n) * was.revenue / was.n AS volume_effect",
            "(hours - n * was.hours / was.n) * was.revenue / was.hours AS length_effect",
            "revenue - hours * was.revenue / was.hours AS rate_effect",
        )
    )


def revenue_trend(rentals: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per location, with 7- and 28-day moving averages and a year-to-date total."""
    daily_revenue = (
        rentals_with_location_and_day(rentals)
        .groupBy("pickup_location", "day")
        .agg(sum_or_zero("total_amount").alias("earned"))
    )
    next_day = F.lead("day").over(Window.partitionBy("pickup_location").orderBy("day"))
    gap_filled = (
        daily_revenue.withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn("date", F.explode(F.sequence("day", "until")))
        .withColumn(
            "revenue",
            F.when(F.col("date") == F.col("day"), F.col("earned")).otherwise(0.0),
        )
    )
    location_window = Window.partitionBy("pickup_location").orderBy("date")
    ytd_window = Window.partitionBy("pickup_location", F.year("date")).orderBy("date")
    return gap_filled.select(
        "pickup_location",
        format_day("date").alias("rental_date"),
        "revenue",
        F.avg("revenue").over(location_window.rowsBetween(-6, 0)).alias("avg_7d"),
        F.avg("revenue").over(location_window.rowsBetween(-27, 0)).alias("avg_28d"),
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
    )


def amount_percentiles(rentals: DataFrame) -> DataFrame:
    """Compute exact quartiles and upper percentiles of the rental amount per location. These are robust to outliers."""
    amount_stats = percentiles(
        rentals, "total_amount", ["pickup_location"], _PERCENTILES
    )
    return amount_stats.withColumnRenamed("value_count", "priced_rows")


def accrual_by_day(rentals: DataFrame) -> DataFrame:
    """Prorate each rental's amount and hours over the days it spans, and sum them per location and day.

    Rentals with the same location, first day and last day differ only in how much of those two days they cover.
    They are pre-aggregated, so far fewer rows need to be exploded into days.
    """
    start, end, first_day, last_day = map(
        F.col, ("start", "end", "first_day", "last_day")
    )
    intervals = (
        rentals.filter(F.col("total_amount").isNotNull() & ends_after_start())
        .withColumns(
            {
                "start": epoch_micros("rental_start_time"),
                "end": epoch_micros("rental_end_time"),
            }
        )
        .withColumn("first_day", period_number(start, MICROS_PER_DAY))
        .withColumn("last_day", period_number(end - 1, MICROS_PER_DAY))
    )

    def sum_accruals(duration_micros: Column) -> Column:
        revenue = F.col("total_amount") * (duration_micros / (end - start))
        return F.struct(
            F.sum(duration_micros / MICROS_PER_HOUR).alias("hours"),
            F.sum(revenue).alias("revenue"),
        )

    date_range_totals = intervals.groupBy("pickup_location", first_day, last_day).agg(
        F.count("*").alias("rentals"),
        sum_accruals(F.least(end, (first_day + 1) * MICROS_PER_DAY) - start).alias(
            "on_first_day"
        ),
        sum_accruals(F.lit(MICROS_PER_DAY)).alias("on_full_day"),
        sum_accruals(end - last_day * MICROS_PER_DAY).alias("on_last_day"),
    )
    daily_accrual = (
        F.when(F.col("day") == first_day, F.col("on_first_day"))
        .when(F.col("day") == last_day, F.col("on_last_day"))
        .otherwise(F.col("on_full_day"))
    )
    return (
        date_range_totals.withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .groupBy(
            "pickup_location",
            F.date_from_unix_date(F.col("day").cast("int")).alias("accrual_date"),
        )
        .agg(
            F.sum("rentals").alias("rentals_out"),
            F.sum(daily_accrual["hours"]).alias("rented_hours"),
            F.sum(daily_accrual["revenue"]).alias("earned_revenue"),
        )
    )
