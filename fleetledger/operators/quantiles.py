"""Exact quantiles in two scans, without shuffling or sorting the input rows.

The first scan builds a fine-grained histogram per group to find the few bins that contain the target positions. The
second filters to those bins and counts the occurrences of each value. Spark's built-in exact ``percentile`` would
collect all distinct values of a group in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.numbers import signed_log
from fleetledger.operators.skew import lookup

# Adjacent bins differ by 1.6% in value; fewer than 100,000 bins cover all finite doubles.
_BINS_PER_LOG_UNIT = 64


def nearest_rank_quantiles(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    fractions: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Compute an exact quantile per group for each named fraction: (3, 4) is the ceil(3n / 4)-th smallest of n."""
    positions = {
        name: f"(value_count * {num} + {denom - 1}) div {denom}"
        for name, (num, denom) in fractions.items()
    }
    return _values_at_positions(df, column, group_cols, positions).drop("value_count")


def percentiles(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count`` and an exact, linearly interpolated percentile for each named fraction, per group."""
    offsets = {
        name: f"((value_count - 1) * double({fraction}))"
        for name, fraction in fractions.items()
    }
    positions = {
        f"{name}_{bound}": f"{bound}({offset}) + 1"
        for name, offset in offsets.items()
        for bound in ("floor", "ceil")
    }
    exprs = (
        f"{name}_floor + ({name}_ceil - {name}_floor) * ({offsets[name]} % 1) AS {name}"
        for name in fractions
    )
    return _values_at_positions(df, column, group_cols, positions).selectExpr(
        *group_cols, "value_count", *exprs
    )


def _values_at_positions(
    df: DataFrame, column: str, group_cols: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's non-null values at the named 1-based ``ranks``, given as SQL over ``value_count``."""
    bin_id = F.floor(signed_log(column) * _BINS_PER_LOG_UNIT)
    binned = df.filter(F.isnotnull(column)).select(
        *group_cols, column, bin_id.alias("band")
    )

    group_window = Window.partitionBy(*group_cols)
    count_below = F.sum("count").over(group_window.orderBy("band")) - F.col("count")
    target_bins = (
        binned.groupBy(*group_cols, "band")
        .count()
        .withColumns(
            {"below": count_below, "value_count": F.sum("count").over(group_window)}
        )
        .filter(
            " OR ".join(
                f"{rank} BETWEEN below + 1 AND below + count" for rank in ranks.values()
            )
        )
        .drop("count")
    )

    cumulative_count = F.col("below") + F.sum("count").over(
        Window.partitionBy(*group_cols, "band").orderBy(column)
    )
    agg_exprs = (
        f"min({column}) FILTER (WHERE reached >= {rank}) AS {name}"
        for name, rank in ranks.items()
    )
    return (
        lookup(binned, target_bins, *group_cols, "band")
        .filter("below IS NOT NULL")
        .groupBy(*group_cols, "value_count", "band", "below", column)
        .count()
        .withColumn("reached", cumulative_count)
        .groupBy(*group_cols, "value_count")
        .agg(*map(F.expr, agg_exprs))
    )
