"""Selecting, sampling and storing the DataFrames that the operators work on."""

import pickle
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.session import sql_settings
from fleetledger.sources.formats import publish
from fleetledger.sources.scratch import materialize, scratch_dir, temporary_scratch

_STEP_SETTINGS = {
    # Every step ends in a stored table or a fetched result, so nothing can ask for its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A batch is held several times over outside the heap, and tasks work on far smaller slices anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def select_texts(documents: DataFrame, *more: Column | str) -> DataFrame:
    """The ``doc_id`` and ``text`` of documents as tasks expect them, in valid UTF-8, and any further columns."""
    text = F.make_valid_utf8(F.col("text").cast("string"))
    return documents.select(F.col("doc_id").cast("bigint"), text.alias("text"), *more)


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents, as they are, whose ``doc_id`` is not listed. If the list is short, they are not shuffled."""
    listed = materialize(ids.select("doc_id"))
    return documents.join(listed, documents["doc_id"] == listed["doc_id"], "left_anti")


def sampling_key() -> Column:
    """A number from 0 up to 1 that is drawn from the ``doc_id`` alone, so that retried tasks draw it again."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)


def sample_rows(rows: DataFrame, max_rows: int) -> DataFrame:
    """At most so many rows, chosen by the hash of their ``doc_id``. Few more than that ever leave their partitions."""
    return _limit_by_sampling_key(
        rows.filter(sampling_key() < 1.1 * max_rows / max(rows.count(), 1)), max_rows
    )


def sample_texts(documents: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Of documents that have been thinned out already, the first drawn, up to so many rows and bytes of text."""
    drawn = Window.orderBy(sampling_key(), "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fitting = _limit_by_sampling_key(
        documents.filter(F.octet_length("text") <= max_bytes), max_rows
    )
    running = fitting.withColumn(
        "bytes_so_far", F.sum(F.octet_length("text")).over(drawn)
    )
    return running.filter(F.col("bytes_so_far") <= max_bytes).drop("bytes_so_far")


def _limit_by_sampling_key(rows: DataFrame, count: int) -> DataFrame:
    return rows.orderBy(sampling_key(), "doc_id").limit(count)


def low_resource_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Settings under which the steps that an operator runs itself take little disk and memory."""
    return sql_settings(spark, _STEP_SETTINGS)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator of many steps run at once, keep its result as a scratch table and free all else it stored."""

    @wraps(operator)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        folder = scratch_dir(spark, operator.__name__)
        with temporary_scratch(spark), low_resource_settings(spark):
            return publish(operator(rows, *arguments, **options), folder)

    return run


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, so that executors do not need this package."""
    return spark.sparkContext.broadcast(_ByValue(model))


class _ByValue:
    def __init__(self, model: object) -> None:
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
