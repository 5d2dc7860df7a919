"""Skew-aware window functions over each key's time-ordered rows.

A plain window sorts all rows of a key in a single task. Here, heavy keys are split into time slices. Rows are
windowed within their slice, and a second window over one aggregate row per slice adds the contribution of earlier
slices. Other keys are not split, and without heavy keys the query plan is the same as for a plain window.
"""

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetledger.functions.times import epoch_micros
from fleetledger.operators.skew import Probe, lookup, with_range_bucket
from fleetledger.sources.scratch import materialize


class Timelines:
    """Rows partitioned by a non-null ``key`` and sorted by ``order``, whose first column is a timestamp.

    :attr:`rows` has an extra ``time_slice`` column, which is null for keys that are not split. Heavy keys are
    detected in ``key_source`` if given, a cheaper DataFrame with roughly the same keys and timestamps. Slicing cannot
    separate identical rows, so set ``copies_are_redundant`` to allow heavily duplicated rows to be deduplicated first.
    Pass ``may_be_heavy=False`` to skip the scan for heavy keys.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        *,
        key_source: DataFrame | None = None,
        copies_are_redundant: bool = False,
        may_be_heavy: bool = True,
    ) -> None:
        self._key, self._order = key, order
        self.rows = df.withColumn("time_slice", F.lit(None).cast("int"))
        self._heavy_keys: DataFrame | None = None
        self._heavy_rows: DataFrame | None = None
        if not may_be_heavy:
            return

        probe = Probe.of(
            (df if key_source is None else key_source).select(key, order[0])
        ).stored()
        self._heavy_keys = heavy = probe.heavy_keys(key)
        if heavy is None:
            return
        event_time = epoch_micros(order[0])
        bounds = Probe(probe.sampled.join(heavy, key, "left_semi")).range_limits(
            event_time
        )
        self._heavy_rows = with_range_bucket(
            df.join(heavy, key, "left_semi"), "time_slice", event_time, bounds
        )
        # A repeated boundary means that a single timestamp has more rows than one range should hold.
        if copies_are_redundant and len(set(bounds)) < len(bounds):
            self._heavy_rows = self._heavy_rows.distinct()
            self.rows = self.rows.join(heavy, key, "left_anti").unionByName(
                self._heavy_rows
            )
        else:
            heavy_time = F.when(F.isnotnull("_shares"), event_time)
            self.rows = with_range_bucket(
                df.join(heavy, key, "left"), "time_slice", heavy_time, bounds
            ).drop("_shares")

    def narrowed_to(self, subset: DataFrame) -> "Timelines":
        """Return timelines for a subset of :attr:`rows`, reusing its ``time_slice`` values to avoid resampling.

        If any key is sliced, the subset is materialized, because each window calculation then reads it twice.
        """
        narrowed = copy(self)
        narrowed.rows = subset
        if self._heavy_keys is not None:
            narrowed.rows = materialize(subset)
            narrowed._heavy_rows = narrowed.rows.join(
                self._heavy_keys, self._key, "left_semi"
            )
        return narrowed

    def slice_window(self) -> WindowSpec:
        """Return the ordered window over the rows of a single slice."""
        partition_cols = (
            [self._key] if self._heavy_rows is None else [self._key, "time_slice"]
        )
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    def running_sums(self, column: str) -> DataFrame:
        """Add ``<column>_before``, the sum of ``column`` over the key's preceding rows."""
        slice_sum = F.zeroifnull(
            F.sum(column).over(_preceding_rows(self.slice_window()))
        )
        return self._across_slices(
            f"{column}_before", slice_sum, F.sum, F.col(column), _add_offset
        )

    def running_maxima(self, column: str) -> DataFrame:
        """Add ``<column>_before``, the maximum of ``column`` over the key's preceding rows (null on its first row)."""
        slice_max = F.max(column).over(_preceding_rows(self.slice_window()))
        return self._across_slices(
            f"{column}_before", slice_max, F.max, F.col(column), F.greatest
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of ``order`` and ``columns`` from the key's previous row (null if none)."""
        row = F.struct(*self._order, *columns)
        return self._across_slices(
            "previous", F.lag(row).over(self.slice_window()), F.max, row, F.coalesce
        )

    def with_next_time(self, df: DataFrame) -> DataFrame:
        """Add ``next_time``, the timestamp of the key's next row (null if none), to another method's output ``df``."""
        time_col = self._order[0]
        slice_keys = [self._key, "time_slice"]
        windowed = df.withColumn(
            "next_time", F.lead(time_col).over(self.slice_window())
        )
        if self._heavy_rows is None:
            return windowed
        next_start = F.lead(F.min(time_col)).over(
            Window.partitionBy(self._key).orderBy("time_slice")
        )
        next_slice_starts = self._heavy_rows.groupBy(*slice_keys).agg(
            next_start.alias("_carried")
        )
        joined = lookup(windowed, next_slice_starts, *slice_keys, key_source=self.rows)
        return joined.select(
            *df.columns, F.coalesce("next_time", "_carried").alias("next_time")
        )

    def _across_slices(
        self,
        name: str,
        within: Column,
        aggregate: Callable[..., Column],
        value: Column,
        combine: Callable[..., Column],
    ) -> DataFrame:
        """Combine the per-slice window expression ``within`` with the aggregate of ``value`` over preceding slices."""
        windowed = self.rows.withColumn(name, within)
        if self._heavy_rows is None:
            return windowed
        preceding_slices = _preceding_rows(
            Window.partitionBy(self._key).orderBy("time_slice")
        )
        prefix_aggregates = (
            self._heavy_rows.groupBy(self._key, "time_slice")
            .agg(aggregate(value).alias("_carried"))
            .withColumn("_carried", aggregate("_carried").over(preceding_slices))
        )
        joined = windowed.join(prefix_aggregates, [self._key, "time_slice"], "left")
        return joined.select(*self.rows.columns, combine(name, "_carried").alias(name))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_offset(within: str, carried: str) -> Column:
    return F.col(within) + F.zeroifnull(carried)
