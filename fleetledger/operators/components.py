"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.skew import lookup, rows_per_task
from fleetledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a ``component``, the id of one of its members.

    Each iteration maps every node to the member of its neighbourhood with the lowest hash and rewrites the edges
    between those representatives. This removes a constant fraction of the nodes regardless of graph shape, so a
    chain of length n takes about log n iterations, each on less data than the last. Iteration stops once the
    remaining edge count is small enough for a single task. Every iteration is materialized, so losing an executor
    costs at most one iteration of work.
    """
    edges = materialize(_simplify_edges(edges))
    mappings: list[DataFrame] = []
    while not mappings or edges.count() > rows_per_task(edges.sparkSession):
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        edges = materialize(
            _simplify_edges(_relabel_nodes(edges, mappings[-1], "a", "b"))
        )

    # Compose the mappings in reverse, smallest first, so that the large first mapping is joined only once.
    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally, "node bigint, component bigint"
    )
    while mappings:
        labels = _relabel_nodes(mappings.pop(), labels, "component")
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS candidate"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS component")
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in ``columns`` with their component in ``mapping``, leaving unmapped ids unchanged."""
    relabelled = df
    for column in columns:
        targets = mapping.selectExpr(f"node AS {column}", "component AS _target")
        relabelled = lookup(relabelled, targets, column, key_source=df)
        relabelled = relabelled.withColumn(column, F.coalesce("_target", column)).drop(
            "_target"
        )
    return relabelled


def _label_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components in memory using union-find with path compression, keeping the lower root on each merge."""
    blocks = [np.array([batch["a"], batch["b"]]) for batch in batches]
    if not blocks:
        return
    nodes, endpoints = np.unique(np.hstack(blocks), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
