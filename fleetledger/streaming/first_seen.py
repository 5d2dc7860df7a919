"""Stateful stream deduplication."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream: DataFrame, keys: Iterable[str], *aggregates: Column
) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears, with aggregates over its rows in that batch.

    Write the result in update mode. ``dropDuplicates`` would shuffle all duplicates of a key to one task and keep an
    arbitrary row. An aggregation combines them map-side, but emits the key in every batch that contains it. In a stream
    ``current_timestamp`` is the checkpointed batch timestamp, so a key is new if it has only one such timestamp.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(*aggregates, F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
