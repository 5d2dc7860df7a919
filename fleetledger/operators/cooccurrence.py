"""Item co-occurrence, computed as a matrix product instead of by enumerating pairs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum width of the dense matrix that a task multiplies. A block with more distinct items is split in half.
_MAX_BLOCK_WIDTH = 1024

# Compute the product this many rows at a time, to limit memory even when a single group exceeds the maximum width.
_STRIPE_HEIGHT = 256


def compute_cooccurrence(
    df: DataFrame, group_col: str, item_col: str, weight: Column | None = None
) -> DataFrame:
    """Return the summed ``product`` of weights for each pair (``item_a``, ``item_b``) that shares a group.

    ``df`` has one row per group and numeric item id, such as a user and a location they have used. With the default
    weight of 1, the product is the number of shared groups. Both orders of each pair and the diagonal are returned.

    A self-join would emit every pair in every group. Instead, each task multiplies the group-by-item matrix of a
    block of groups by its transpose and Spark sums the blocks, so a group with every item costs no more than any
    other. A group's items are collected into one row, so they should be a low-cardinality dimension such as locations.
    """
    weight = F.lit(1.0) if weight is None else weight.cast("double")
    entry = F.struct(F.col(item_col).cast("long").alias("item"), weight.alias("weight"))
    return (
        df.groupBy(group_col)
        .agg(F.collect_list(entry).alias("entries"))
        .select("entries")
        .mapInArrow(
            _compute_batch_products, "item_a bigint, item_b bigint, product double"
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("product").alias("product"))
    )


def _compute_batch_products(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _compute_block_products(batch.column("entries"))


def _compute_block_products(groups: pa.ListArray) -> Iterator[pa.RecordBatch]:
    entries = groups.flatten()
    items, col_indices = np.unique(
        entries.field("item").to_numpy(), return_inverse=True
    )
    if len(items) > _MAX_BLOCK_WIDTH and len(groups) > 1:
        yield from _compute_block_products(groups[: len(groups) // 2])
        yield from _compute_block_products(groups[len(groups) // 2 :])
        return
    matrix = np.zeros((len(groups), len(items)))
    row_indices = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
    matrix[row_indices, col_indices] = entries.field("weight").to_numpy()
    for offset in range(0, len(items), _STRIPE_HEIGHT):
        stripe = matrix[:, offset : offset + _STRIPE_HEIGHT].T @ matrix
        a, b = np.nonzero(stripe)
        yield pa.record_batch(
            {"item_a": items[offset + a], "item_b": items[b], "product": stripe[a, b]}
        )
