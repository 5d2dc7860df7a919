"""Incremental matching of streaming corrections to the rental records they amend."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetledger.functions.times import time_literal
from fleetledger.operators.skew import lookup, build_key_filter
from fleetledger.session import run_concurrently
from fleetledger.sources.scratch import materialize
from fleetledger.sources.tables import Source
from fleetledger.streaming.job import StreamJob, batch_writer

_CORRECTION_COLUMNS = (
    "correction_id bigint, rental_id bigint, change_type string, new_amount double"
)
_RECORD_COLUMNS = "received_at timestamp_ntz, old_amount double"


class CorrectionMatchStream(StreamJob):
    """Matches each correction to its rental's records received from 30 days before to 1 day after it, by default.

    Either side may arrive first, and changes can be logged months late. A stream-stream join would have to keep months
    of records in state and would drop anything arriving even later. Instead, both sides are stored as narrow tables.
    Each batch reads only the rental IDs and time ranges it can match, and late rows are never dropped.
    """

    inputs = ("rental_transactions", "rental_corrections")

    def __init__(
        self,
        spark: SparkSession,
        inbox: Source,
        output_dir: str,
        days_before: int = 30,
        days_after: int = 1,
    ) -> None:
        super().__init__(spark, inbox, output_dir)
        self._before, self._after = (
            F.expr(f"INTERVAL {days} DAYS") for days in (days_before, days_after)
        )
        record_schema = f"rental_id bigint, {_RECORD_COLUMNS}"
        correction_schema = f"{_CORRECTION_COLUMNS}, changed_at timestamp_ntz"
        self._records = self.table(
            "records", record_schema, order=["rental_id", "received_at"]
        )
        self._corrections = self.table(
            "corrections", correction_schema, order=["correction_id"]
        )
        self._matches = self.table(
            "matches", f"{_CORRECTION_COLUMNS}, {_RECORD_COLUMNS}"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        records = self.arrivals().selectExpr(
            "rental_id", "received_at", "total_amount AS old_amount"
        )
        corrections = self.arrivals("rental_corrections").selectExpr(
            "correction_id",
            "rental_id",
            "change_type",
            "total_amount AS new_amount",
            "changed_at",
        )
        events = records.filter("rental_id IS NOT NULL").unionByName(
            corrections, allowMissingColumns=True
        )
        return {"matches": batch_writer(events, "append", self._match)}

    def result(self) -> DataFrame:
        """Return all matches, plus one row with null record columns for each correction that is still unmatched."""
        matches = self._matches.read()
        matched_ids = matches.select("correction_id").distinct()
        unmatched = (
            self._corrections.read()
            .drop("changed_at")
            .join(matched_ids, "correction_id", "left_anti")
        )
        return matches.unionByName(unmatched, allowMissingColumns=True)

    def _match(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Append the batch's records and corrections, then its new matches. All three writes are idempotent."""
        batch_corrections, bounds = _materialize_corrections_with_bounds(batch_df)
        existing_corrections = self._corrections.read(
            narrow=build_key_filter(batch_corrections, "correction_id")
        )
        new_rows = {
            self._records: batch_df.filter("correction_id IS NULL"),
            self._corrections: batch_corrections.distinct().join(
                existing_corrections, "correction_id", "left_anti"
            ),
        }
        run_concurrently(
            self.spark, lambda table: table.append(new_rows[table], batch_id), new_rows
        )

        # Join new records to all corrections and old records to new corrections, so old pairs are never rematched.
        new_records = self._records.added_by(batch_id)
        new_corrections = self._corrections.added_by(batch_id)
        old_records = (
            self._records.read("batch").filter(F.col("batch") < batch_id).drop("batch")
        )
        all_corrections = self._corrections.read()
        candidate_corrections = materialize(
            _filter_to_match_window(
                all_corrections,
                "changed_at",
                new_records,
                bounds["received_at"],
                self._after,
                self._before,
            )
        )
        old_candidates = _filter_to_match_window(
            old_records,
            "received_at",
            new_corrections,
            bounds["changed_at"],
            self._before,
            self._after,
        )
        new_candidates = new_records.transform(
            build_key_filter(candidate_corrections, "rental_id", salted=True)
        )
        matches = self._pairs(
            _union_with_new_record_flag(new_candidates, old_candidates),
            _union_with_new_record_flag(candidate_corrections, new_corrections),
        )
        return self._matches.append(matches, batch_id)

    def _pairs(self, records: DataFrame, corrections: DataFrame) -> DataFrame:
        """Join on rental ID, ``new_record`` and day, exploding each correction over the days in its match window.

        Even for a hot rental ID, false candidate pairs can occur only on the first and last day of the window.
        The window is clipped to the date range of the rental's records, so a single record needs only one day.
        """
        dated_records = materialize(records).withColumn(
            "day", F.col("received_at").cast("date")
        )
        # Materialize because Spark's skew join optimization applies to two tables, but not to a join with an aggregate.
        date_bounds = materialize(
            dated_records.groupBy("rental_id").agg(
                F.min("day").alias("first"), F.max("day").alias("last")
            )
        )
        window_start = F.col("changed_at") - self._before
        window_end = F.col("changed_at") + self._after
        first_day = F.greatest("first", window_start.cast("date"))
        last_day = F.least("last", window_end.cast("date"))
        exploded_corrections = (
            corrections.join(date_bounds, "rental_id")
            .filter(F.isnotnull("changed_at") & (first_day <= last_day))
            .select(
                *corrections.columns,
                F.explode(F.sequence(first_day, last_day)).alias("day"),
            )
        )
        candidate_pairs = lookup(
            dated_records, exploded_corrections, "rental_id", "new_record", "day"
        )
        return candidate_pairs.filter(
            F.col("received_at").between(window_start, window_end)
        )


def _materialize_corrections_with_bounds(
    batch_df: DataFrame,
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the batch's materialized corrections and the min/max of its ``received_at`` and ``changed_at``.

    Both are computed in one pass, because every action on a batch rereads the files of both inputs.
    """
    observation = Observation()
    bounds = (
        F.array(F.min(col), F.max(col)).cast("array<string>").alias(col)
        for col in ("received_at", "changed_at")
    )
    corrections = materialize(
        batch_df.observe(observation, *bounds).filter("correction_id IS NOT NULL")
    )
    return corrections, observation.get


def _filter_to_match_window(
    stored_df: DataFrame,
    time_col: str,
    new_df: DataFrame,
    span: list[str],
    lookback: Column,
    lookahead: Column,
) -> DataFrame:
    """Filter stored rows to the rental IDs in ``new_df`` and to ``span`` extended by ``lookback`` and ``lookahead``."""
    start, end = map(time_literal, span)
    return stored_df.filter(
        F.col(time_col).between(start - lookback, end + lookahead)
    ).transform(build_key_filter(new_df, "rental_id"))


def _union_with_new_record_flag(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Union the inputs into one side of the join, with ``new_record`` flagging rows used to match new records."""
    return new_df.withColumn("new_record", F.lit(True)).unionByName(
        old_df.withColumn("new_record", F.lit(False))
    )
