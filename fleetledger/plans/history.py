"""Build an SCD Type 2 history of the rentals, so that KPIs can be reproduced for any point in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import time_literal
from fleetledger.operators.skew import Probe, lookup
from fleetledger.operators.timelines import Timelines
from fleetledger.sources.schemas import RENTAL_FIELDS, VERSION_FIELDS
from fleetledger.sources.scratch import materialize


def rental_history(rentals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per rental version, numbered in ``version``. Consecutive identical states form one version.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while current). Until a
    rental's first correction its latest record applies; from then on only corrections apply, and a delete ends the
    version without starting another. Records with a null id are ignored. Skewed (heavy) rental ids are processed
    separately, with their timelines split into time slices.
    """
    records, changes = (
        df.filter("rental_id IS NOT NULL") for df in (rentals, corrections)
    )
    heavy_ids = Probe.of(
        records.select("rental_id").union(changes.select("rental_id"))
    ).heavy_keys("rental_id")
    if heavy_ids is None:
        return _versions(records, changes, heavy=False)
    non_skewed = _versions(
        *(df.join(heavy_ids, "rental_id", "left_anti") for df in (records, changes)),
        heavy=False
    )
    skewed = _versions(
        *(df.join(heavy_ids, "rental_id", "left_semi") for df in (records, changes)),
        heavy=True
    )
    return non_skewed.unionByName(skewed)


def rentals_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """Return a snapshot of the rentals as of a date or timestamp, usable as input to any KPI."""
    as_of_time = time_literal(as_of)
    is_expired = (F.col("valid_to") <= as_of_time).eqNullSafe(True)
    return history.filter((F.col("valid_from") <= as_of_time) & ~is_expired).select(
        *RENTAL_FIELDS
    )


def _versions(records: DataFrame, corrections: DataFrame, *, heavy: bool) -> DataFrame:
    """Build the version history for rental ids that are either all skewed (``heavy``) or all non-skewed."""
    states = _build_state_timeline(records, corrections, heavy=heavy)
    # Materialize only for time-sliced timelines, which read their input more than once.
    timelines = Timelines(
        materialize(states) if heavy else states,
        "rental_id",
        ["at"],
        may_be_heavy=heavy,
    )
    state_changes = timelines.narrowed_to(
        timelines.with_previous("state")
        .filter("NOT state <=> previous.state")
        .selectExpr(
            "rental_id", "time_slice", "at", "state", "int(isnotnull(state)) AS opens"
        )
    )
    # A change to a non-null state opens a version, and the next change of any kind closes it.
    return (
        state_changes.running_sums("opens")
        .transform(state_changes.with_next_time)
        .filter("opens = 1")
        .selectExpr(
            "rental_id",
            "state.*",
            "opens_before + 1 AS version",
            "at AS valid_from",
            "next_time AS valid_to",
        )
    )


def _build_state_timeline(
    records: DataFrame, corrections: DataFrame, *, heavy: bool
) -> DataFrame:
    """Return each rental's ``state`` (null if deleted) at the timestamp ``at`` of every applicable event."""
    fields = F.struct(*VERSION_FIELDS)
    first_changes = corrections.groupBy("rental_id").agg(
        F.min("changed_at").alias("first_change")
    )
    # Skip skew detection for rentals already known to have no heavy ids.
    key_source = records if heavy else records.limit(0)
    record_events = (
        lookup(records, first_changes, "rental_id", key_source=key_source)
        .filter("first_change IS NULL OR received_at < first_change")
        .select("rental_id", F.col("received_at").alias("at"), fields.alias("record"))
    )
    new_state = F.when(~F.col("change_type").eqNullSafe("delete"), fields).alias(
        "outcome"
    )
    correction_events = corrections.select(
        "rental_id", F.col("changed_at").alias("at"), new_state, "correction_id"
    )
    events = record_events.unionByName(correction_events, allowMissingColumns=True)
    if not heavy:
        # Partition by rental id so that this aggregation and all downstream windows share one shuffle and one sort.
        events = events.repartition("rental_id")
    return (
        events.groupBy("rental_id", "at", F.isnotnull("record"))
        .agg(
            F.coalesce(F.max("record"), F.max_by("outcome", "correction_id")).alias(
                "state"
            )
        )
        .select("rental_id", "at", "state")
    )
