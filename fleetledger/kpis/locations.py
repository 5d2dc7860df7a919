"""KPIs per pickup location."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import all_not_null
from fleetledger.functions.money import sum_or_zero
from fleetledger.functions.times import (
    SECONDS_PER_HOUR,
    duration_seconds,
    rental_day,
    total_hours,
)


def rentals_with_location_and_day(rentals: DataFrame) -> DataFrame:
    """Filter to rentals with a non-null pickup location and start time, and add the start date as ``day``."""
    filtered_rentals = rentals.filter(
        all_not_null("pickup_location", "rental_start_time")
    )
    return filtered_rentals.withColumn("day", rental_day())


def location_figures(rentals: DataFrame) -> DataFrame:
    """Compute all metrics per pickup location, including the null group. Spark prunes unselected aggregates.

    The distinct count shuffles by location and vehicle, so a hot key such as a busy airport is spread over all tasks.
    """
    hours = total_hours()
    timed_rentals = F.count(duration_seconds())
    return rentals.groupBy("pickup_location").agg(
        F.sum("total_amount").alias("total_revenue"),
        F.count("rental_id").alias("total_transactions"),
        F.avg("total_amount").alias("avg_transaction"),
        F.max("total_amount").alias("max_transaction"),
        F.min("total_amount").alias("min_transaction"),
        F.count_distinct("vehicle_id").alias("unique_vehicles"),
        timed_rentals.alias("timed_rentals"),
        hours.alias("total_hours"),
        F.try_divide(hours, timed_rentals).alias("avg_hours"),
    )


def location_kpis(rentals: DataFrame) -> DataFrame:
    """Build the published location table of revenue, count, amount, vehicle and duration metrics in one scan.

    Rentals with a null pickup location form one row with only ``total_revenue`` populated. Revenue therefore
    reconciles with the overall total, while the other metrics cover non-null locations only.
    """
    metrics_by_alias = {
        "total_transactions": "total_transactions",
        "avg_transaction": "avg_transaction",
        "max_transaction": "max_transaction",
        "min_transaction": "min_transaction",
        "unique_vehicles": "unique_vehicles",
        "total_revenue_by_location": "total_revenue",
        "total_rental_duration_by_location": "total_hours",
    }
    has_location = F.col("pickup_location").isNotNull()
    return location_figures(rentals).select(
        "pickup_location",
        "total_revenue",
        *(
            F.when(has_location, F.col(metric)).alias(alias)
            for alias, metric in metrics_by_alias.items()
        ),
    )


def totals_schema(id_type: str = "bigint") -> str:
    """Return the DDL schema of the running totals used to compute location KPIs incrementally."""
    return (
        f"pickup_location {id_type}, total_revenue double, total_transactions bigint, priced_rows bigint, "
        "max_transaction double, min_transaction double, unique_vehicles bigint, total_seconds double"
    )


def rental_totals(rentals: DataFrame) -> DataFrame:
    """Return each rental's increment to its location's running totals, excluding the distinct vehicle count."""
    filtered_rentals = rentals.filter("pickup_location IS NOT NULL").withColumn(
        "seconds", duration_seconds()
    )
    return filtered_rentals.selectExpr(
        "pickup_location",
        "total_amount AS total_revenue",
        "bigint(rental_id IS NOT NULL) AS total_transactions",
        "bigint(total_amount IS NOT NULL) AS priced_rows",
        "total_amount AS max_transaction",
        "total_amount AS min_transaction",
        "double(seconds) AS total_seconds",
    )


def select_location_vehicles(rentals: DataFrame) -> DataFrame:
    """Select the pickup location and vehicle ID of every rental where both are non-null."""
    key_columns = ("pickup_location", "vehicle_id")
    return rentals.filter(all_not_null(*key_columns)).select(*key_columns)


def new_vehicle_totals(new_location_vehicles: DataFrame) -> DataFrame:
    """Return a ``unique_vehicles`` increment of 1 for each new location-vehicle pair."""
    return new_location_vehicles.select(
        "pickup_location", F.lit(1).alias("unique_vehicles")
    )


def merge_totals(*partial_totals: DataFrame) -> DataFrame:
    """Merge running totals and increments into one row per location. All metrics except min and max are summed."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        partial_totals,
    )
    agg_funcs = {
        "max_transaction": F.max,
        "min_transaction": F.min,
        "unique_vehicles": sum_or_zero,
    }
    agg_exprs = (
        agg_funcs.get(name, F.sum)(name).alias(name)
        for name in combined.columns
        if name != "pickup_location"
    )
    return combined.groupBy("pickup_location").agg(*agg_exprs)


def kpis_from_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the location KPIs from running totals."""
    return totals.select(
        "pickup_location",
        "total_revenue",
        "total_transactions",
        F.try_divide("total_revenue", "priced_rows").alias("avg_transaction"),
        "max_transaction",
        "min_transaction",
        "unique_vehicles",
        (F.col("total_seconds") / SECONDS_PER_HOUR).alias("total_hours"),
        *extra_columns,
    )
