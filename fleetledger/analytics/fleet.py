"""Vehicle timeline analytics: utilization, idle time and double bookings.

Long timelines are split into time slices to mitigate skew, so a hot key such as a placeholder vehicle id is
distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions import all_not_null
from fleetledger.functions.times import (
    ends_after_start,
    hours_between,
    format_month,
    month_number,
    month_start,
)
from fleetledger.operators.skew import get_shuffle_partitions
from fleetledger.operators.timelines import Timelines
from fleetledger.sources.scratch import materialize

# Booking index ranges are split into chunks of this size and repartitioned across tasks before being exploded.
_CHUNK_SIZE = 1_024


def _valid_rental_periods(rentals: DataFrame, *required_cols: str) -> DataFrame:
    """Return ``start`` and ``end`` for rentals with a positive duration, a vehicle and non-null ``required_cols``."""
    return rentals.filter(
        all_not_null("vehicle_id", *required_cols) & ends_after_start()
    ).selectExpr(
        "vehicle_id",
        "rental_start_time AS start",
        "rental_end_time AS end",
        *required_cols,
    )


def monthly_utilization(rentals: DataFrame) -> DataFrame:
    """Compute rented hours and utilization per vehicle and month. Overlapping time is counted once."""
    # Trim each interval to the part not covered by earlier ones, which makes the intervals disjoint.
    disjoint_intervals = (
        Timelines(
            _valid_rental_periods(rentals),
            "vehicle_id",
            ["start"],
            copies_are_redundant=True,
        )
        .running_maxima("end")
        .withColumn("start", F.greatest("start", "end_before"))
        .filter("start < end")
        .withColumns(
            {"first_month": month_number("start"), "last_month": month_number("end")}
        )
    )
    month = F.col("month")
    clipped_start = F.when(month == F.col("first_month"), F.col("start")).otherwise(
        month_start(month)
    )
    clipped_end = F.when(month == F.col("last_month"), F.col("end")).otherwise(
        month_start(month + 1)
    )
    monthly_hours = (
        disjoint_intervals.withColumn(
            "month", F.explode(F.sequence("first_month", "last_month"))
        )
        .groupBy("vehicle_id", "month")
        .agg(F.sum(hours_between(clipped_start, clipped_end)).alias("busy_hours"))
        # A rental that ends exactly on a month boundary contributes no time to the new month.
        .filter("busy_hours > 0")
        .withColumn("month", month_start(month))
    )
    return monthly_hours.select(
        "vehicle_id",
        format_month("month").alias("rental_month"),
        "busy_hours",
        F.expr("least(busy_hours / (24 * day(last_day(month))), 1) AS utilization"),
    )


def turnaround(rentals: DataFrame) -> DataFrame:
    """Compute idle time between trips and the relocation count (next pickup elsewhere) per dropoff location."""
    order_cols = ["start", "end", "pickup_location", "dropoff_location"]
    trips = _valid_rental_periods(rentals, "pickup_location", "dropoff_location")
    return (
        Timelines(trips, "vehicle_id", order_cols, copies_are_redundant=True)
        .with_previous()
        # Filter out duplicate trips and each vehicle's first trip, where previous is null.
        .filter(F.col("previous") != F.struct(*order_cols))
        .withColumn(
            "idle_hours", F.greatest(hours_between("previous.end", "start"), F.lit(0))
        )
        .groupBy("previous.dropoff_location")
        .agg(
            F.count("*").alias("turnarounds"),
            F.avg("idle_hours").alias("avg_idle_hours"),
            F.max("idle_hours").alias("max_idle_hours"),
            F.count_if(F.expr("pickup_location != previous.dropoff_location")).alias(
                "relocations"
            ),
        )
    )


def double_bookings(rentals: DataFrame) -> DataFrame:
    """Return every pair of distinct rentals that overlap on the same vehicle, with the overlap interval.

    Records with the same rental and vehicle are merged into one booking, from earliest start to latest end. With a
    vehicle's bookings indexed by start time, each overlaps the range from the next index to the last booking that
    starts before it ends. An equi-join on that index generates only the pairs that actually overlap.
    """
    bookings = materialize(
        _add_overlap_indices(materialize(_overlap_candidates(rentals)))
    )
    earlier_bookings = (
        bookings.filter("number < last_partner")
        .selectExpr(
            "*", f"explode(sequence(number + 1, last_partner, {_CHUNK_SIZE})) AS chunk"
        )
        .repartition(
            get_shuffle_partitions(rentals.sparkSession),
            "vehicle_id",
            "number",
            "chunk",
        )
        .selectExpr(
            "vehicle_id",
            f"explode(sequence(chunk, least(chunk + {_CHUNK_SIZE - 1}, last_partner))) AS number",
            "rental_id AS earlier_id",
            "end AS earlier_end",
        )
    )
    return earlier_bookings.join(bookings, ["vehicle_id", "number"]).selectExpr(
        "vehicle_id",
        "least(earlier_id, rental_id) AS rental_id_a",
        "greatest(earlier_id, rental_id) AS rental_id_b",
        "start AS overlap_start",
        "least(earlier_end, end) AS overlap_end",
    )


def _overlap_candidates(rentals: DataFrame) -> DataFrame:
    """Return all overlapping bookings, plus the last in each time slice, since ``lead`` cannot cross slices."""
    intervals = _valid_rental_periods(rentals, "rental_id")
    bookings = intervals.groupBy("vehicle_id", "rental_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    timelines = Timelines(
        bookings, "vehicle_id", ["start", "rental_id"], key_source=intervals
    )
    return (
        timelines.running_maxima("end")
        .withColumn("next_start", F.lead("start").over(timelines.slice_window()))
        .filter(
            "end_before > start OR coalesce(next_start < end, time_slice IS NOT NULL)"
        )
        .select(*bookings.columns)
    )


def _add_overlap_indices(bookings: DataFrame) -> DataFrame:
    """Add each booking's index (``number``) and that of the last booking to start before it ends (``last_partner``)."""
    # End events sort before start events at the same timestamp, so back-to-back bookings do not overlap.
    events = bookings.selectExpr(
        "vehicle_id", "rental_id", "posexplode(array(end, start)) AS (starts, at)"
    )
    return (
        Timelines(events, "vehicle_id", ["at", "starts", "rental_id"])
        .running_sums("starts")
        .groupBy("vehicle_id", "rental_id")
        .agg(
            F.min("at").alias("start"),
            F.max("at").alias("end"),
            (F.min("starts_before") + 1).alias("number"),
            F.max("starts_before").alias("last_partner"),
        )
    )
