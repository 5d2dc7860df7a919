"""KPIs per vehicle and vehicle type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import all_not_null
from fleetledger.functions.fields import normalised_name, null_if_empty
from fleetledger.functions.money import cents, sum_or_zero
from fleetledger.functions.times import (
    duration_seconds,
    format_month,
    rental_day,
    total_hours,
)
from fleetledger.operators.ranking import with_descending_rank
from fleetledger.operators.skew import lookup
from fleetledger.sources.scratch import materialize


def deduplicate_vehicles(vehicles: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per vehicle, with its type trimmed and lower-cased (null if empty) and the given attributes.

    Assumes that duplicate rows for a vehicle are identical.
    """
    vehicle_type = null_if_empty(normalised_name("vehicle_type"))
    return vehicles.select(
        "vehicle_id", vehicle_type.alias("vehicle_type"), *attributes
    ).distinct()


def with_vehicle_type(
    df: DataFrame, vehicles: DataFrame, *, reused: bool = False
) -> DataFrame:
    """Add ``vehicle_type`` from :func:`deduplicate_vehicles`, joined on ``vehicle_id``; null for unknown vehicles."""
    return lookup(df, deduplicate_vehicles(vehicles), "vehicle_id", reused=reused)


def _aggregate_by_vehicle(rentals: DataFrame) -> DataFrame:
    """Pre-aggregate rentals per vehicle to reduce shuffle size and avoid key skew in joins with the fleet."""
    return rentals.groupBy("vehicle_id").agg(
        F.count("rental_id").alias("total_transactions"),
        F.sum("total_amount").alias("total_revenue"),
        total_hours().alias("total_hours"),
        F.count(duration_seconds()).alias("timed_rentals"),
        F.max("rental_start_time").alias("last_start"),
    )


def duration_by_vehicle_type(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return transaction count and total and mean rental hours per vehicle type; unknown vehicles get a null type."""
    return (
        _aggregate_by_vehicle(rentals)
        .join(deduplicate_vehicles(vehicles), "vehicle_id", "left")
        .groupBy("vehicle_type")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            F.sum("total_hours").alias("total_hours"),
            F.try_divide(F.sum("total_hours"), F.sum("timed_rentals")).alias(
                "avg_hours"
            ),
        )
    )


def vehicle_performance(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each listed vehicle's KPIs and revenue rank within its type, including vehicles with no rentals."""
    metrics = materialize(
        deduplicate_vehicles(vehicles)
        .join(
            _aggregate_by_vehicle(rentals).drop("timed_rentals"), "vehicle_id", "left"
        )
        .fillna(0, ["total_transactions", "total_revenue", "total_hours"])
    )
    return with_descending_rank(
        metrics, "revenue_rank", cents("total_revenue"), ["vehicle_type"]
    )


def fleet_yield(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return revenue per vehicle-day by vehicle type and rental start month, counting idle vehicles too."""
    fleet = deduplicate_vehicles(vehicles)
    monthly_revenue = (
        rentals.filter("rental_start_time IS NOT NULL")
        .groupBy("vehicle_id", F.trunc(rental_day(), "month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .join(fleet, "vehicle_id")
        .groupBy("vehicle_type", "month")
        .agg(
            F.count("*").alias("rented_vehicles"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    fleet_sizes = fleet.groupBy(F.col("vehicle_type").alias("listed_type")).agg(
        F.count("*").alias("listed_vehicles")
    )
    return monthly_revenue.join(
        fleet_sizes, F.expr("vehicle_type <=> listed_type")
    ).select(
        "vehicle_type",
        format_month("month").alias("rental_month"),
        "listed_vehicles",
        "rented_vehicles",
        "revenue",
        F.expr(
            "revenue / listed_vehicles / day(last_day(month)) AS revenue_per_vehicle_day"
        ),
    )


def service_yield(
    rentals: DataFrame, vehicles: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return revenue per in-service vehicle-day, by vehicle type and for each month that has rentals.

    Unlike :func:`fleet_yield`, this excludes days on which a vehicle was in maintenance, sold or not yet purchased.
    Days in overlapping ``periods`` count once. Periods with a null start are ignored, and those with a null end are
    open-ended. Rentals that start outside all of their vehicle's periods are reported as ``unaccounted_revenue``.

    A vehicle's service days in a month are encoded as a bitmask, so periods are merged by aggregation without sorting.
    """
    daily_revenue = materialize(
        rentals.filter(all_not_null("vehicle_id", "rental_start_time"))
        .groupBy(
            "vehicle_id",
            F.trunc(rental_day(), "month").alias("month"),
            F.day(rental_day()).alias("day"),
        )
        .agg(F.sum("total_amount").alias("revenue"))
    )
    start_bit, end_bit = (
        f"least(greatest(coalesce(datediff({date_col}, month), 31), 0), day(last_day(month)))"
        for date_col in ("in_service_date", "out_of_service_date")
    )
    service_masks = (
        periods.filter("in_service_date IS NOT NULL")
        .withColumn("months", daily_revenue.agg(F.collect_set("month")).scalar())
        .withColumn("month", F.explode("months"))
        .withColumn(
            "days", F.expr(f"shiftleft(1L, {end_bit}) - shiftleft(1L, {start_bit})")
        )
        .filter("days > 0")
        .groupBy("vehicle_id", "month")
        .agg(F.bit_or("days").alias("days"))
    )
    in_service = F.expr("getbit(days, day - 1) <=> 1")
    per_vehicle = (
        daily_revenue.join(service_masks, ["vehicle_id", "month"], "full")
        .groupBy("vehicle_id", "month")
        .agg(
            F.max(F.bit_count("days")).alias("service_days"),
            F.sum(F.when(in_service, F.col("revenue"))).alias("revenue"),
            F.sum(F.when(~in_service, F.col("revenue"))).alias("unaccounted_revenue"),
        )
    )
    return (
        per_vehicle.join(deduplicate_vehicles(vehicles), "vehicle_id", "left")
        .groupBy("vehicle_type", format_month("month").alias("rental_month"))
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("service_days", "revenue", "unaccounted_revenue")
            )
        )
        .withColumn("revenue_per_service_day", F.try_divide("revenue", "service_days"))
    )
