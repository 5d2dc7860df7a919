"""Exact ranking and top-k operators that never sort an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions import ColumnOrName
from fleetledger.operators.skew import Probe, lookup, with_range_bucket


def with_rank_stats(
    df: DataFrame, value: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank and cumulative share within its group, by a non-null numeric ``value``, descending.

    ``rank`` is 1 plus the number of rows with a higher value. ``cumulative_share`` is the fraction of the group's
    total that comes from rows with at least this value.

    This is a sample sort: rows are shuffled once into range buckets, and per-bucket counts give the rank offsets.
    The input is scanned several times, so materialize it first if it is expensive to compute.
    """
    bucketed = with_range_bucket(df, "_range", value, Probe.of(df).range_limits(value))
    buckets_desc = Window.partitionBy(*group_cols).orderBy(F.desc("_range"))
    bucket_stats = (
        bucketed.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("rows"), F.sum(value).alias("total"))
        .select(
            *group_cols,
            "_range",
            (F.sum("rows").over(buckets_desc) - F.col("rows")).alias("_rows_ahead"),
            F.sum("total").over(buckets_desc).alias("_total_through"),
            F.sum("total").over(Window.partitionBy(*group_cols)).alias("_total"),
        )
    )
    # Tied rows can be ranked without being co-located, so salt buckets that hold only ties across many tasks.
    salt = F.expr("IF(_range % 2 = 1, spark_partition_id(), 0)")
    window = Window.partitionBy(*group_cols, "_range", "_salt").orderBy(value.desc())
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tail_sum = F.sum(value).over(unbounded_window) - F.sum(value).over(window)
    ranked = bucketed.withColumn("_salt", salt).withColumns(
        {"_rank": F.rank().over(window), "_total_behind": tail_sum}
    )
    return lookup(
        ranked, bucket_stats, *group_cols, "_range", key_source=bucketed
    ).selectExpr(
        *df.columns,
        "_rows_ahead + _rank AS rank",
        "try_divide(_total_through - _total_behind, _total) AS cumulative_share",
    )


def with_descending_rank(
    df: DataFrame, name: str, value: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``rank`` from :func:`with_rank_stats` as the column ``name``."""
    return (
        with_rank_stats(df, value, group_cols)
        .drop("cumulative_share")
        .withColumnRenamed("rank", name)
    )


def top_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit before the shuffle (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``),
    so each task emits at most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
