"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with error bounds.

A unit vector ``x`` is stored as a scale, int8 codes and the norm ``e`` of its quantisation error. By the Cauchy-Schwarz
inequality, the cosine similarity of two vectors exceeds their quantised dot product by at most ``ex + ey + ex * ey``.
Tiles of codes, a quarter of the size of the floats, are multiplied pairwise, and only candidate pairs whose upper bound
reaches the threshold are recomputed in double precision, so there are no false negatives.

Identical vectors are deduplicated before comparison. Tasks return link counts and a spanning forest rather than all
pairs. As in any exact high-dimensional search, the number of tile products is quadratic in the number of distinct
vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import flatten_lists
from fleetledger.llm.frames import stores_result
from fleetledger.llm.graph import smallest_reachable, union_trees
from fleetledger.operators.skew import get_shuffle_partitions
from fleetledger.sources.scratch import materialize

_CELL_KEYS = ("width", "low", "high")
_TILE_SCHEMA = "width int, tile bigint, ids array<bigint>, codes binary, scales array<double>, errors array<double>"

# Safety margin, well above any floating-point rounding error in the bound.
_ROUNDING_MARGIN = 1e-5
_ROWS_PER_BATCH = 256
_COMPONENTS_PER_BATCH = 1 << 17


@stores_result
def embedding_duplicate_groups(
    embeddings: DataFrame, *, threshold: float = 0.95, tile_size: int = 4_096
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine similarity is at least ``threshold``. ``n_links`` counts a vector's direct
    links, and ``component_id`` is the minimum id in its connected component. Vectors that are null, empty or zero, or
    that contain a null or non-finite value, have no links. Vectors of different dimensions are never linked. Rows with
    a null id and duplicate rows are dropped. ``tile_size`` limits the size of a task and does not affect the result;
    larger tiles mean less shuffling.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vector = F.col("embedding").cast("array<double>")
    valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.when(
        valid,
        F.struct(
            F.xxhash64(vector).alias("first"),
            F.xxhash64(F.lit(1), vector).alias("second"),
        ),
    )
    hashed_vectors = materialize(
        embeddings.filter("vec_id IS NOT NULL")
        .select(F.col("vec_id").cast("bigint"), digest.alias("digest"), "embedding")
        .dropDuplicates(["vec_id", "digest"])
    )
    unique_vectors = materialize(
        hashed_vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )

    candidates = _find_candidates(
        unique_vectors, math.ceil(max(unique_vectors.count(), 1) / tile_size), threshold
    )
    matches = materialize(
        candidates.join(
            unique_vectors.withColumn("width", F.size("embedding")).drop("digest"),
            ["node", "width"],
        )
        .groupBy(*_CELL_KEYS)
        .applyInArrow(
            lambda cell: _link_cell(cell, threshold),
            "node bigint, root bigint, links bigint",
        )
    )
    components = smallest_reachable(
        matches.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    groups_by_digest = (
        unique_vectors.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component_id, node) AS smallest",
        )
    )
    return hashed_vectors.join(groups_by_digest, "digest", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "vec_id = coalesce(smallest, vec_id) AS kept",
    )


def _find_candidates(
    unique_vectors: DataFrame, tile_count: int, threshold: float
) -> DataFrame:
    """For each cell (pair of tiles), return the vectors in any pair whose similarity bound reaches the threshold."""
    tiles = (
        unique_vectors.select("node", "embedding")
        .withColumns(
            {
                "width": F.size("embedding"),
                "tile": F.pmod(F.xxhash64("node"), tile_count),
            }
        )
        .groupBy("width", "tile")
        .applyInArrow(_quantise_tile, _TILE_SCHEMA)
    )
    cells = tiles.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(tile_count - 1)))
    ).withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    # Set the partition count explicitly so that AQE does not coalesce by size: cells are small but compute-heavy.
    return (
        cells.repartition(
            get_shuffle_partitions(unique_vectors.sparkSession), *_CELL_KEYS
        )
        .groupBy(*_CELL_KEYS)
        .applyInArrow(
            lambda cell: _screen_cell(cell, threshold),
            "width int, low bigint, high bigint, tile bigint, node bigint",
        )
    )


class Quantised(NamedTuple):
    """Unit vectors approximated as ``scales * codes``, each with the norm of its quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Normalise each row and quantise it to int8, mapping its largest absolute value to 127."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )


def iter_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float, same_tile: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the row indices of all pairs whose cosine similarity may reach the threshold."""
    # Integers of this size are exact in floating point, where matrix multiplication is much faster.
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    columns = right.codes.T.astype(dtype)
    column_scales = right.scales.astype(dtype)
    cutoff = 1 + threshold - _ROUNDING_MARGIN
    for row_start in range(0, len(left.codes), _ROWS_PER_BATCH):
        batch = slice(row_start, row_start + _ROWS_PER_BATCH)
        col_start = row_start if same_tile else 0
        scales = left.scales[batch]
        error_factors = 1 + left.errors[batch]
        products = left.codes[batch].astype(dtype) @ columns[:, col_start:]
        products *= column_scales[col_start:]
        if same_tile:
            products[np.tril_indices(len(products))] = -np.inf
        rows = np.flatnonzero(
            scales * products.max(axis=1) + error_factors * (1 + right.errors.max())
            >= cutoff
        )
        bounds = scales[rows, None] * products[rows] + np.outer(
            error_factors[rows], 1 + right.errors[col_start:]
        )
        a, b = np.nonzero(bounds >= cutoff)
        yield row_start + rows[a], col_start + b


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the embeddings as a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    vectors = (
        flatten_lists(rows["embedding"])[0].astype(np.float64).reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _quantise_tile(rows: pa.Table) -> pa.Table:
    codes, scales, errors = Quantised.of(_to_scaled_matrix(rows))
    packed = {
        "ids": [rows["node"].to_numpy()],
        "codes": [codes.tobytes()],
        "scales": [scales],
        "errors": [errors],
    }
    return pa.table({"width": rows["width"][:1], "tile": rows["tile"][:1], **packed})


def _screen_cell(cell: pa.Table, threshold: float) -> pa.Table:
    def unpack_tile(row: int) -> Quantised:
        scales, errors = (
            cell[name][row].values.to_numpy() for name in ("scales", "errors")
        )
        return Quantised(
            np.frombuffer(cell["codes"][row].as_py(), np.int8).reshape(len(scales), -1),
            scales,
            errors,
        )

    ids, offsets = flatten_lists(cell["ids"])
    is_candidate = np.zeros(len(ids), bool)
    for a, b in iter_candidate_pairs(
        unpack_tile(0), unpack_tile(-1), threshold, same_tile=len(cell) == 1
    ):
        is_candidate[a] = is_candidate[offsets[-2] + b] = True
    tile_indices = np.repeat(np.arange(len(cell)), np.diff(offsets))[is_candidate]
    return (
        cell.select([*_CELL_KEYS, "tile"])
        .take(tile_indices)
        .append_column("node", pa.array(ids[is_candidate]))
    )


def _link_cell(cell: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector with its union-find root and its link count within the cell, counting duplicates."""
    nodes, copies, tiles = (
        cell[name].to_numpy() for name in ("node", "copies", "tile")
    )
    vectors = _to_scaled_matrix(cell)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    left = np.flatnonzero(tiles == tiles.min())
    right = np.flatnonzero(tiles == tiles.max())
    roots = np.arange(len(cell))
    link_counts = np.zeros(len(cell), np.int64)
    quantised_tiles = Quantised.of(vectors[left]), Quantised.of(vectors[right])
    for rows, columns in iter_candidate_pairs(
        *quantised_tiles, threshold, same_tile=len(left) == len(cell)
    ):
        batch_count = 1 + len(rows) * vectors.shape[1] // _COMPONENTS_PER_BATCH
        for a, b in zip(
            np.array_split(left[rows], batch_count),
            np.array_split(right[columns], batch_count),
        ):
            is_linked = (
                np.einsum("ij,ij->i", vectors[a], vectors[b])
                / np.sqrt(sq_norms[a] * sq_norms[b])
                >= threshold
            )
            a, b = a[is_linked], b[is_linked]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            union_trees(roots, a, b)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )
