"""Apply the back office's change log to the rentals.

The log is delivered at least once and out of order. A rental's latest correction is determined by ``changed_at``,
with ties broken by ``correction_id``. It replaces all of the rental's records with its own fields, or removes them if
it is a delete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.money import HALF_A_CENT, sum_or_zero
from fleetledger.functions.times import format_day, rental_day
from fleetledger.operators.skew import lookup
from fleetledger.sources.batch_table import BatchTable
from fleetledger.sources.schemas import (
    RENTAL_FIELDS,
    SCHEMAS,
    VERSION_FIELDS,
    with_id_type,
)
from fleetledger.sources.scratch import materialize


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each rental, with all its columns."""
    order_cols = ("changed_at", "correction_id")
    value_cols = (
        name for name in corrections.columns if name not in ("rental_id", *order_cols)
    )
    latest = corrections.groupBy("rental_id").agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("deciding")
    )
    return latest.select("rental_id", "deciding.*")


def _is_delete() -> Column:
    return F.col("change_type").eqNullSafe("delete")


def _flag_uncorrected(rentals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add an ``untouched`` flag that is true for rentals with no correction."""
    corrected_ids = (
        corrections.select("rental_id").distinct().withColumn("untouched", F.lit(False))
    )
    return lookup(rentals, corrected_ids, "rental_id").fillna(True, ["untouched"])


def _merge_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the snapshot, keeping deletes as tombstones so that older changes cannot undo them."""
    combined = snapshot.unionByName(changes)
    is_correction = F.col("correction_id").isNotNull()
    uncorrected = _filter_uncorrected(
        combined.filter(~is_correction), changes.filter(is_correction)
    )
    return uncorrected.unionByName(
        get_latest_corrections(combined.filter(is_correction))
    )


def _filter_uncorrected(records: DataFrame, corrections: DataFrame) -> DataFrame:
    return _flag_uncorrected(records, corrections).filter("untouched").drop("untouched")


class CorrectedRentals:
    """A merge-on-read rental table, updated in batches from new records and the change log.

    Each batch writes only a delta. Deltas are merged with the snapshot on read and compacted every few batches. New
    rows are detected by comparing with the table rather than by log offset, so input can be replayed or arrive out of
    order, and an interrupted merge can be rerun. ``id_type`` is the SQL type of the id columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_deltas: int = 16,
        id_type: str = "bigint",
    ) -> None:
        schema = with_id_type(SCHEMAS["rental_corrections"], id_type)
        self._table = BatchTable(spark, path, schema, _merge_changes, max_deltas)
        self._unresolved = BatchTable(spark, path, schema)

    def load(self, rentals: DataFrame) -> bool:
        """Insert the records missing from the table, and return whether there were any.

        Records are matched on all fields plus ``received_at``, and duplicates within ``rentals`` are preserved.
        Records for a rental that already has a correction are superseded and skipped.
        """
        records = rentals.selectExpr(
            "bigint(NULL) AS correction_id",
            "string(NULL) AS change_type",
            "received_at AS changed_at",
            *RENTAL_FIELDS,
        )
        if not self._table.next_batch_id():
            return self._table.replace(records, 0)
        existing = (
            self._table.read().filter("correction_id IS NULL").select(*records.columns)
        )
        return self._append_any(
            _filter_uncorrected(records, self._corrections()).exceptAll(existing)
        )

    def apply(self, corrections: DataFrame) -> bool:
        """Merge the corrections that are newer than the stored ones, and return whether there were any."""
        order_key = F.struct("changed_at", "correction_id")
        existing = self._corrections().select("rental_id", order_key.alias("standing"))
        updates = get_latest_corrections(corrections).join(
            existing, "rental_id", "left"
        )
        return self._append_any(
            updates.filter(F.isnull("standing") | (order_key > F.col("standing"))).drop(
                "standing"
            )
        )

    def catch_up(self, change_log: DataFrame, num_batches: int = 3) -> None:
        """Merge all or part of a change log in up to ``num_batches`` batches, in ``correction_id`` order."""
        correction_id = F.col("correction_id")
        min_id, max_id = change_log.agg(
            F.min(correction_id), F.max(correction_id)
        ).first()
        if min_id is not None:
            end_ids = sorted(
                {
                    min_id + (max_id - min_id) * step // num_batches
                    for step in range(1, num_batches + 1)
                }
            )
            for start_id, end_id in zip(
                [min_id, *(end_id + 1 for end_id in end_ids)], end_ids
            ):
                self.apply(change_log.filter(correction_id.between(start_id, end_id)))

    def read(self) -> DataFrame:
        """Return the current rentals; ``correction_id`` is the latest correction, or null for an original record."""
        return (
            self._table.read()
            .filter(~_is_delete())
            .select(*RENTAL_FIELDS, "correction_id")
        )

    def _corrections(self) -> DataFrame:
        return get_latest_corrections(
            self._unresolved.read().filter("correction_id IS NOT NULL")
        )

    def _append_any(self, df: DataFrame) -> bool:
        df = materialize(df)
        return not df.isEmpty() and self._table.append(df, self._table.next_batch_id())


def find_restated_days(rentals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the days whose transaction count or revenue the corrections change, with before and after values."""
    columns = ("rental_id", "rental_start_time", "total_amount")
    records = _flag_uncorrected(rentals.select(*columns), corrections).select(
        *columns, F.lit(True).alias("before"), F.col("untouched").alias("after")
    )
    upserts = (
        get_latest_corrections(
            corrections.select(*columns, "changed_at", "correction_id", "change_type")
        )
        .filter(~_is_delete())
        .select(*columns, F.lit(False).alias("before"), F.lit(True).alias("after"))
    )
    stages = ("before", "after")
    daily_totals = (
        records.unionByName(upserts)
        .filter(F.col("rental_start_time").isNotNull())
        .groupBy(rental_day().alias("rental_date"))
        .agg(
            *(
                F.count(F.when(F.col(stage), F.col("rental_id"))).alias(
                    f"transactions_{stage}"
                )
                for stage in stages
            ),
            *(
                sum_or_zero(F.when(F.col(stage), F.col("total_amount"))).alias(
                    f"revenue_{stage}"
                )
                for stage in stages
            ),
        )
    )
    count_changed = F.col("transactions_before") != F.col("transactions_after")
    revenue_changed = (
        F.abs(F.col("revenue_before") - F.col("revenue_after")) > HALF_A_CENT
    )
    return daily_totals.filter(count_changed | revenue_changed).withColumn(
        "rental_date", format_day("rental_date")
    )


def resolve_current_rentals(rentals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the current record for each rental: its latest correction, or else the last record received.

    Records with a null id cannot be deduplicated and are all kept. Records and corrections are resolved in a single
    aggregation, which avoids a join and reduces duplicates map-side.
    """
    records = rentals.filter("rental_id IS NOT NULL").selectExpr(
        "*", "false AS corrects", "received_at AS changed_at"
    )
    candidates = records.unionByName(
        corrections.selectExpr("*", "true AS corrects"), allowMissingColumns=True
    )
    current_record = F.max(
        F.struct(
            "corrects", "changed_at", "correction_id", "change_type", *VERSION_FIELDS
        )
    )
    resolved = (
        candidates.groupBy("rental_id")
        .agg(current_record.alias("standing"))
        .select("rental_id", "standing.*")
    )
    null_id_records = rentals.filter("rental_id IS NULL")
    return (
        resolved.filter(~_is_delete())
        .select(*RENTAL_FIELDS)
        .unionByName(null_id_records.select(*RENTAL_FIELDS))
    )


def compare_location_revenue(rentals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compare transactions and revenue per pickup location before and after :func:`resolve_current_rentals`.

    The published tables count every record received, so the difference shows how much duplicates and unapplied
    corrections distort them.
    """
    datasets = {
        "received": rentals.select(*RENTAL_FIELDS),
        "settled": resolve_current_rentals(rentals, corrections),
    }
    received, resolved = (
        df.withColumn("side", F.lit(side)) for side, df in datasets.items()
    )
    agg_exprs = (
        *(
            f"count(rental_id) FILTER (WHERE side = '{side}') AS {side}_transactions"
            for side in datasets
        ),
        *(
            f"coalesce(sum(total_amount) FILTER (WHERE side = '{side}'), 0) AS {side}_revenue"
            for side in datasets
        ),
    )
    return (
        received.unionByName(resolved)
        .groupBy("pickup_location")
        .agg(*map(F.expr, agg_exprs))
    )
