"""Rental demand per location, by time and vehicle type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions import all_not_null
from fleetledger.functions.times import (
    SECONDS_PER_HOUR,
    format_day,
    ends_after_start,
    epoch_seconds,
    period_number,
)
from fleetledger.kpis.locations import rentals_with_location_and_day
from fleetledger.kpis.vehicles import deduplicate_vehicles
from fleetledger.operators.ranking import top_per_group
from fleetledger.operators.skew import lookup


def weekday_hour_demand(rentals: DataFrame) -> DataFrame:
    """Return pickups, revenue and share of the location's pickups per location, weekday (Monday is 1) and hour."""
    hourly_demand = (
        rentals_with_location_and_day(rentals)
        .groupBy(
            "pickup_location",
            (F.weekday("day") + 1).alias("iso_weekday"),
            F.hour("rental_start_time").alias("start_hour"),
        )
        .agg(F.count("*").alias("pickups"), F.sum("total_amount").alias("revenue"))
    )
    location_pickups = F.sum("pickups").over(Window.partitionBy("pickup_location"))
    return hourly_demand.withColumn("pickup_share", F.col("pickups") / location_pickups)


def spike_days(
    rentals: DataFrame, weeks: int = 8, spike_factor: float = 3, min_pickups: int = 3
) -> DataFrame:
    """Return the days on which a location's pickups were at least ``spike_factor`` times its baseline.

    The baseline is the median for the same weekday over the preceding ``weeks``, counting days without rentals
    as 0. Days without a full lookback period are excluded.
    """
    daily_demand = (
        rentals_with_location_and_day(rentals)
        .groupBy("pickup_location", "day")
        .agg(F.count("*").alias("pickups"), F.sum("total_amount").alias("revenue"))
    )
    weekday_window = Window.partitionBy("pickup_location", F.weekday("day")).orderBy(
        F.unix_date("day")
    )
    pickup_history = F.collect_list("pickups").over(
        weekday_window.rangeBetween(-7 * weeks, -7)
    )
    demand_with_history = daily_demand.withColumns(
        {
            "busiest_first": F.sort_array(pickup_history, asc=False),
            "first_day": F.min("day").over(Window.partitionBy("pickup_location")),
        }
    )
    # Days without rentals have no row, so indices past the end of the descending array count as 0.
    upper, lower = (
        F.coalesce(F.get("busiest_first", index), F.lit(0))
        for index in ((weeks - 1) // 2, weeks // 2)
    )
    return (
        demand_with_history.withColumn("usual_pickups", (upper + lower) / 2)
        .filter(F.datediff("day", "first_day") >= 7 * weeks)
        .filter(
            F.col("pickups")
            >= F.greatest(F.lit(min_pickups), spike_factor * F.col("usual_pickups"))
        )
        .select(
            "pickup_location",
            format_day("day").alias("rental_date"),
            "pickups",
            "usual_pickups",
            "revenue",
        )
    )


def vehicle_type_mix(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute each vehicle type's share of a location's rentals and its ``lift`` over the network-wide share."""
    location_type_totals = (
        rentals.filter(F.col("pickup_location").isNotNull())
        .groupBy("pickup_location", "vehicle_id")
        .agg(F.count("*").alias("rentals"), F.sum("total_amount").alias("revenue"))
        .join(deduplicate_vehicles(vehicles), "vehicle_id", "left")
        .groupBy("pickup_location", "vehicle_type")
        .agg(F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"))
    )
    total_rentals = F.sum("rentals")
    type_share = F.col("rentals") / total_rentals.over(
        Window.partitionBy("pickup_location")
    )
    network_pickups = rentals.select(F.count("pickup_location")).scalar()
    network_share = (
        total_rentals.over(Window.partitionBy("vehicle_type")) / network_pickups
    )
    return location_type_totals.withColumns(
        {"type_share": type_share, "lift": type_share / network_share}
    )


def peak_concurrent_rentals(rentals: DataFrame) -> DataFrame:
    """Return each location's peak number of concurrent rentals and the time it was first reached.

    Uses a sweep line where pickups are +1 and returns are -1. Hourly counts prune nearly all of a busy location's
    hours, so only events in the few candidate peak hours are shuffled and sorted. Events are netted per timestamp,
    so a simultaneous return and pickup do not overlap.
    """
    events = (
        rentals.filter(all_not_null("pickup_location") & ends_after_start())
        .selectExpr(
            "pickup_location",
            "posexplode(array(rental_end_time, rental_start_time)) AS (is_pickup, at)",
        )
        .withColumn("change", F.expr("2 * is_pickup - 1"))
        .withColumn("second", epoch_seconds("at"))
        .withColumn("hour", period_number("second", SECONDS_PER_HOUR))
    )
    # Sort timestamps per second and seconds per hour, so both windows have bounded partitions even during bursts.
    per_second_keys = ("pickup_location", "hour", "out_before", "second")
    per_second_window = Window.partitionBy(*per_second_keys).orderBy("at")
    per_hour_window = Window.partitionBy("pickup_location", "hour").orderBy("second")
    concurrency = (
        lookup(events, _candidate_peak_hours(events), "pickup_location", "hour")
        .filter("out_before IS NOT NULL")
        .groupBy(*per_second_keys, "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("rise", F.sum("change").over(per_second_window))
        .groupBy(*per_second_keys)
        .agg(
            F.sum("change").alias("change"),
            F.expr("min(struct(-rise, at, rise)) AS highest"),
        )
        .withColumn("gained", F.sum("change").over(per_hour_window) - F.col("change"))
        .selectExpr(
            "pickup_location", "out_before + gained + highest.rise AS out", "highest.at"
        )
    )
    peaks = top_per_group(concurrency, 1, ["pickup_location"], [F.desc("out"), "at"])
    return peaks.selectExpr(
        "pickup_location", "out AS peak_rentals", "at AS first_peak_at"
    )


def _candidate_peak_hours(events: DataFrame) -> DataFrame:
    """Return the hours that may contain a location's peak, with the count of rentals already active (``out_before``).

    An hour qualifies if ``out_before`` plus its pickups reaches the location's maximum end-of-hour concurrency.
    """
    location_window = Window.partitionBy("pickup_location")
    return (
        events.groupBy("pickup_location", "hour")
        .agg(F.sum("change").alias("change"), F.sum("is_pickup").alias("pickups"))
        .withColumn("out_after", F.sum("change").over(location_window.orderBy("hour")))
        .withColumns(
            {
                "out_before": F.expr("out_after - change"),
                "best": F.max("out_after").over(location_window),
            }
        )
        .filter("pickups > 0 AND out_before + pickups >= best")
        .select("pickup_location", "hour", "out_before")
    )
