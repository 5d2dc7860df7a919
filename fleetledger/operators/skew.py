"""Skew-aware joins and range partitioning.

A key is *heavy* (skewed) if its row count exceeds both half that of an average shuffle partition and the session
setting ``spark.fleetledger.rowsPerTask``, below which splitting is not worth the overhead. Heavy keys and range
boundaries are estimated from a small random sample. The sample only affects partitioning: every row is processed, and
results never depend on it.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.sources.formats import observe_row_count
from fleetledger.sources.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.fleetledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000

# Expected sample rows for a range or the smallest heavy key, enough to estimate its size to within about 10%.
_SAMPLE_ROWS_PER_BUCKET = 100

# Caps the list of range boundaries, which is serialized with the tasks.
_MAX_RANGES = 8_192

# Minimum sample rows per range. Smaller samples produce fewer ranges.
_MIN_SAMPLE_ROWS = 4

# Maximum number of keys to inline in an IN filter. Larger key sets use a semi join.
_MAX_IN_LIST_KEYS = 1_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows that a single task may always process without splitting."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it to ``repartition`` stops AQE from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    key_source: DataFrame | None = None,
    reused: bool = False,
) -> DataFrame:
    """Left-join ``lookup_df`` to ``facts``, which may have heavy keys, using null-safe equality.

    A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast to avoid shuffling the facts. A larger
    one uses a shuffle join that salts each heavy key across as many tasks as it needs. Heavy keys are detected in
    ``key_source`` if given, a cheaper DataFrame with roughly the same keys as ``facts``. Set ``reused`` if several
    actions use the result, so that a shuffle join is materialized and runs only once.
    """
    if not _within_broadcast_threshold(lookup_df):
        # The size estimate for a derived table can be far too high; materializing it gives the actual size.
        lookup_df = materialize(lookup_df)
    if _within_broadcast_threshold(lookup_df):
        return _left_join(facts, F.broadcast(lookup_df), keys)
    heavy = Probe.of(
        (facts if key_source is None else key_source).select(*keys)
    ).heavy_keys(*keys)
    joined = (
        _left_join(facts, lookup_df, keys)
        if heavy is None
        else _salted_join(facts, lookup_df, keys, heavy)
    )
    return materialize(joined) if reused else joined


def build_key_filter(
    df: DataFrame, key: str, *, salted: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the non-null integer or string keys found in ``df``.

    A small key set becomes an IN filter, which is pushed down to the scan to skip files. A larger one uses a semi
    join. ``df`` is scanned once. If ``salted``, a shuffle join first samples the table for heavy keys and salts them.
    """
    keys, get_count = observe_row_count(
        df.select(key).filter(F.isnotnull(key)).distinct()
    )
    materialized_keys = materialize(keys)
    if get_count() > _MAX_IN_LIST_KEYS:
        return lambda table: _semi_join(table, materialized_keys, key, salted)
    literals = [_to_sql_literal(row[0]) for row in materialized_keys.collect()]
    return lambda table: table.filter(f"{key} IN ({', '.join(literals) or 'NULL'})")


class Probe:
    """A random sample just large enough to detect keys or ranges with too many rows for a single task."""

    def __init__(self, sampled: DataFrame) -> None:
        self.sampled = sampled

    @classmethod
    def of(cls, df: DataFrame) -> "Probe":
        """Sample ``df`` lazily. Each query on the probe rescans ``df`` unless :meth:`stored` is used first."""
        fraction = _SAMPLE_ROWS_PER_BUCKET / max(
            rows_per_task(df.sparkSession), _SAMPLE_ROWS_PER_BUCKET
        )
        return cls(df.sample(fraction, seed=0))

    def stored(self) -> "Probe":
        """Return a copy of this probe with its sample materialized."""
        return Probe(materialize(self.sampled))

    def heavy_keys(self, *keys: str) -> DataFrame | None:
        """Return the heavy keys with their number of salt buckets in ``_shares``, or None if there are none.

        By definition there are fewer than two per shuffle partition, so the result is safe to broadcast.
        """
        spark = self.sampled.sparkSession
        counts = self.sampled.groupBy(*keys).count()
        min_limit = min(rows_per_task(spark), _SAMPLE_ROWS_PER_BUCKET)
        limit = counts.selectExpr(
            f"greatest(sum(count) / {_get_bucket_count(spark)}, {min_limit})"
        ).scalar()
        # Materialize to guarantee that both sides of a join see the same keys.
        heavy = materialize(
            counts.select(
                *keys, F.ceil(F.col("count") / limit).alias("_shares")
            ).filter("_shares > 1")
        )
        return None if heavy.isEmpty() else F.broadcast(heavy)

    def range_limits(self, value: Column) -> list[float]:
        """Return boundaries for ranges of roughly equal size: two per shuffle partition, or fewer for small inputs."""
        num_ranges = min(_get_bucket_count(self.sampled.sparkSession), _MAX_RANGES)
        fractions = F.expr(
            f"array({', '.join(str(step / num_ranges) for step in range(1, num_ranges))})"
        )
        quantiles = F.percentile_approx(
            value.cast("double"), fractions, 10 * num_ranges
        )
        bounds, sample_size = self.sampled.agg(quantiles, F.count("*")).first()
        step = math.ceil(num_ranges * _MIN_SAMPLE_ROWS / max(sample_size, 1))
        return (bounds or [])[step - 1 :: step]


def with_range_bucket(
    df: DataFrame, name: str, value: Column, bounds: Sequence[float]
) -> DataFrame:
    """Add the column ``name``, a range bucket id that is non-decreasing in ``value``.

    Values between two boundaries get an even id, and each boundary gets its own odd id. A very frequent value always
    becomes a boundary, so each bucket is either small or contains only ties.
    """
    # Adding zero normalises -0.0 to 0.0; the binary search would otherwise place it below 0.0.
    splits = sorted({bound + 0.0 for bound in bounds if math.isfinite(bound)}) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_value", outputCol="_reached"
    )
    lower_bound = (
        f"get(array({', '.join(f'{split}D' for split in splits)}), int(_reached) - 1)"
    )
    return (
        bucketizer.transform(df.withColumn("_value", value.cast("double") + 0.0))
        .withColumn(name, F.expr(f"2 * int(_reached) - int(_value <=> {lower_bound})"))
        .drop("_value", "_reached")
    )


def _to_sql_literal(key: int | str) -> str:
    """Format a key as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return f"string(X'{key.encode().hex()}')" if isinstance(key, str) else str(key)


def _get_bucket_count(spark: SparkSession) -> int:
    """Return the number of equal-sized buckets: two per shuffle partition, to allow for hash collisions."""
    return 2 * get_shuffle_partitions(spark)


def _within_broadcast_threshold(df: DataFrame) -> bool:
    """Apply the planner's broadcast size check, which the Python API does not expose."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _semi_join(df: DataFrame, keys_df: DataFrame, key: str, salted: bool) -> DataFrame:
    heavy = (
        Probe.of(df.select(key)).heavy_keys(key)
        if salted and not _within_broadcast_threshold(keys_df)
        else None
    )
    if heavy is None:
        return df.join(keys_df, key, "left_semi")
    return (
        _salted_join(df, keys_df.withColumn("_wanted", F.lit(True)), [key], heavy)
        .filter("_wanted")
        .drop("_wanted")
    )


def _salted_join(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], heavy: DataFrame
) -> DataFrame:
    num_salts = F.coalesce("_shares", F.lit(1))
    # Salting by input partition id spreads even identical rows and, unlike a random salt, is stable on task retries.
    salted = _left_join(facts, heavy, keys).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), num_salts)
    )
    replicated = _left_join(lookup_df, heavy, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _left_join(
        salted.drop("_shares"), replicated.drop("_shares"), [*keys, "_salt"]
    ).drop("_salt")


def _left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )
