"""Value propagation along weighted edges for a fixed number of steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.sources.scratch import materialize

# Planning time grows superlinearly with the number of chained joins, so truncate the lineage after this many steps.
_STEPS_PER_PLAN = 5


def propagate(
    edges: DataFrame, values: DataFrame, steps: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``value[target] = sum(weight * value[source] + inflow)``, summed over incoming edges, ``steps`` times.

    ``edges`` has the columns ``source``, ``target``, ``weight`` and ``inflow``; ``values`` and the result have
    ``node`` and ``value``. All also have ``group_cols``, which identify independent graphs and must not be null.
    Nodes with no incoming edges are dropped after the first step.
    """
    edges = materialize(edges.withColumnRenamed("source", "node"))
    value = F.sum(F.col("weight") * F.col("value") + F.col("inflow")).alias("value")
    target = F.col("target").alias("node")
    for step in range(steps):
        if step and step % _STEPS_PER_PLAN == 0:
            values = materialize(values)
        values = (
            edges.join(values, [*group_cols, "node"])
            .groupBy(*group_cols, target)
            .agg(value)
        )
    return values
