"""Base class and helpers for streaming jobs: file sources, checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetledger.session import sql_settings
from fleetledger.sources.batch_table import BatchTable, MergeFunction
from fleetledger.sources.formats import force_evaluation
from fleetledger.sources.schemas import with_id_type
from fleetledger.sources.scratch import temporary_scratch
from fleetledger.sources.storage import qualify_path
from fleetledger.sources.tables import Source, as_delivery

# Applied unless the session overrides them. State grows with users, vehicles and records, so it is stored
# off-heap in RocksDB, and each batch checkpoints only its changelog.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local or mounted disk, the default checkpoint file manager spawns several shell commands per file commit.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """Base class for jobs that stream files from ``<inbox>/<table>`` and update tables under ``output_dir``.

    The inbox is a directory of Parquet files, or a ``Delivery`` for CSV files or string IDs.

    Checkpoints are stored alongside the tables, so a job recreated with the same directories resumes where the
    previous run stopped, without losing or duplicating rows.
    """

    inputs: ClassVar[tuple[str, ...]] = ("rental_transactions",)

    def __init__(self, spark: SparkSession, inbox: Source, output_dir: str) -> None:
        self.spark = spark
        self.inbox = as_delivery(inbox)
        self.output_dir = output_dir

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def arrivals(self, table: str = "rental_transactions") -> DataFrame:
        """Read a table's incoming files as a stream with its declared schema."""
        return self.inbox.arrivals(self.spark, table)

    def table(
        self,
        name: str,
        schema: StructType | str,
        merge_fn: MergeFunction | None = None,
        order: Sequence[str] = (),
    ) -> BatchTable:
        """Return a table under ``output_dir`` whose ID columns use the inbox's ID type."""
        table_schema = with_id_type(schema, self.inbox.id_type)
        return BatchTable(
            self.spark, f"{self.output_dir}/{name}", table_schema, merge_fn, order=order
        )

    def run(self, interval: str | None = None) -> None:
        """Process all available data and stop, or keep running on a trigger ``interval`` such as ``"5 minutes"``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries: list[StreamingQuery] = []
        try:
            with sql_settings(self.spark, self._missing_settings()):
                for name, writer in self.writers().items():
                    checkpoint = f"{self.output_dir}/checkpoints/{name}"
                    queries.append(
                        writer.option("checkpointLocation", checkpoint)
                        .trigger(**trigger)
                        .start()
                    )
            # Poll each query in turn so that a failure is detected even while another query is still running.
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _missing_settings(self) -> dict[str, str]:
        defaults = _STREAM_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        if qualify_path(self.spark, self.output_dir).startswith("file:"):
            defaults |= _MOUNTED_DISK_DEFAULTS
        return {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }


def batch_writer(
    stream: DataFrame, output_mode: str, commit: Callable[[DataFrame, int], bool]
) -> DataStreamWriter:
    """Build a writer that passes each batch and its ID to ``commit``, which returns false if already committed."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            if not commit(batch_df, batch_id):
                # A replayed batch must still be evaluated to update the state store.
                force_evaluation(batch_df)

    return stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)


def file_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. The file sink's metadata log prevents duplicate writes."""
    return stream.writeStream.format("parquet").option("path", path)
