"""Connected components, each labelled with its minimum node id."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.components import connected_components
from fleetledger.operators.skew import lookup, rows_per_task
from fleetledger.sources.scratch import materialize


def union_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union ``a`` and ``b`` pairwise, in place, in a fully compressed union-find forest, keeping the smaller root."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the materialized edges (``a``, ``b``) with ``component_id``, its minimum reachable id.

    Upstream tasks should already have reduced their matching pairs to spanning forests. If the edge count is small
    enough, a single task merges them. Otherwise, components are computed by distributed graph contraction.
    """
    if edges.count() <= rows_per_task(edges.sparkSession):
        return materialize(
            edges.select("a", "b")
            .coalesce(1)
            .mapInArrow(_merge, "node bigint, component_id bigint")
        )
    members = materialize(connected_components(edges))
    component_ids = members.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return materialize(lookup(members, component_ids, "component").drop("component"))


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.array([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = np.arange(len(nodes))
        union_trees(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component_id": nodes[roots]})
