"""Test embedding deduplication against all-pairs cosine similarity in double precision."""

import math

import numpy as np
import pytest

from fleetledger.llm.embedding_duplicates import (
    Quantised,
    embedding_duplicate_groups,
    iter_candidate_pairs,
)
from tests.llm.corpora import collect_by_id, min_reachable_ids, with_conflicting_columns


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")


def make_clustered_embeddings(dimensions: int) -> np.ndarray:
    """Generate clusters with cosine similarity near 0.95 and varied norms. A third of the rows duplicate one vector."""
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((12, dimensions)).repeat(
        25, axis=0
    ) + 0.25 * rng.standard_normal((300, dimensions))
    vectors *= rng.lognormal(0, 3, (300, 1))
    return rng.permutation(np.vstack([vectors, vectors[:1].repeat(150, axis=0)]))


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("tile_size", [4_096, 40])
def test_groups_match_brute_force(spark, tile_size):
    vectors = make_clustered_embeddings(24)
    adjacency = cosine_similarity_matrix(vectors) >= 0.95
    component_ids = min_reachable_ids(
        {i: np.flatnonzero(row).tolist() for i, row in enumerate(adjacency)}
    )
    df = with_conflicting_columns(embeddings(spark, list(enumerate(vectors.tolist()))))
    expected = {
        i: (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    }
    assert (
        collect_by_id(embedding_duplicate_groups(df, tile_size=tile_size)) == expected
    )


@pytest.mark.parametrize("width", [3, 64, 1_100])
def test_candidates_include_all_matches_and_exclude_dissimilar_pairs(width):
    vectors = make_clustered_embeddings(width)
    vectors[::7, 0] *= 5
    quantised = Quantised.of(vectors)
    similarities = np.triu(cosine_similarity_matrix(vectors), 1)
    is_candidate = np.zeros_like(similarities, bool)
    for a, b in iter_candidate_pairs(quantised, quantised, 0.95, same_tile=True):
        is_candidate[a, b] = True
    assert is_candidate[similarities >= 0.95].all()
    assert not is_candidate[similarities < 0.85].any()


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    valid_vectors = [[1e300, 0.0], [3.0, 4.0], [1e-300, -0.0], [1.0, 0.0, 0.0]]
    rows = [
        *enumerate([*valid_vectors, *invalid_vectors, *invalid_vectors]),
        (1, valid_vectors[1]),
        (None, valid_vectors[1]),
    ]
    groups = collect_by_id(
        embedding_duplicate_groups(embeddings(spark, rows), threshold=0.6, tile_size=2)
    )
    assert groups == {
        i: (i, 2, 0, i == 0) if i < 3 else (i, 0, i, True) for i in range(16)
    }


def test_no_vectors(spark):
    assert embedding_duplicate_groups(embeddings(spark, [])).collect() == []
