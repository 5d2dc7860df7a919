"""Streaming sessionization of each user's rentals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetledger.functions import ColumnOrName, all_not_null
from fleetledger.functions.times import MICROS_PER_HOUR, epoch_micros, period_number
from fleetledger.operators.skew import build_key_filter
from fleetledger.sources.batch_table import newest_per_key
from fleetledger.sources.tables import Source
from fleetledger.streaming.job import StreamJob, batch_writer


class SessionStream(StreamJob):
    """Groups each user's rentals into sessions whose consecutive start times are at most ``gap_hours`` apart.

    A late record can extend a session or merge two, however old they are. Spark's session windows support this only
    by emitting every session in every batch. Instead, each batch merges its rentals into the stored sessions of the
    affected users and replaces only those.
    """

    _SCHEMA = "user_id bigint, first_start timestamp_ntz, last_start timestamp_ntz, rentals bigint, total_spent double"

    def __init__(
        self, spark: SparkSession, inbox: Source, output_dir: str, gap_hours: int = 72
    ) -> None:
        super().__init__(spark, inbox, output_dir)
        self._gap = gap_hours * MICROS_PER_HOUR
        self._sessions = self.table(
            "sessions", self._SCHEMA, newest_per_key("user_id"), order=["user_id"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        rentals = self.arrivals().filter(all_not_null("user_id", "rental_start_time"))
        initial_sessions = rentals.select(
            "user_id",
            F.col("rental_start_time").alias("first_start"),
            F.col("rental_start_time").alias("last_start"),
            F.lit(1).alias("rentals"),
            F.col("total_amount").alias("total_spent"),
        )
        return {"sessions": batch_writer(initial_sessions, "append", self._merge)}

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> bool:
        # Rentals that start in the same gap-sized time bucket always share a session. Pre-aggregating them limits
        # skew, since even the most active user contributes at most one row per bucket.
        partial_sessions = _merge_sessions(
            batch_df,
            period_number(epoch_micros("first_start"), self._gap).alias("piece"),
        )
        existing_sessions = self._sessions.read(
            narrow=build_key_filter(batch_df, "user_id")
        )

        user_window = Window.partitionBy("user_id").orderBy("first_start")
        prev_max_start = F.max("last_start").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        numbered_sessions = (
            partial_sessions.unionByName(existing_sessions)
            .withColumn(
                "opens",
                epoch_micros("first_start") - epoch_micros(prev_max_start) > self._gap,
            )
            .withColumn("piece", F.count_if("opens").over(user_window))
        )
        return self._sessions.append(
            _merge_sessions(numbered_sessions, "piece"), batch_id
        )


def _merge_sessions(sessions: DataFrame, group_key: ColumnOrName) -> DataFrame:
    """Merge each user's sessions that share a ``group_key``, which is expected to be a column named ``piece``."""
    return (
        sessions.groupBy("user_id", group_key)
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("rentals").alias("rentals"),
            F.sum("total_spent").alias("total_spent"),
        )
        .drop("piece")
    )
