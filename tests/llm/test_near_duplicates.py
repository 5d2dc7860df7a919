"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from fleetledger.llm import near_duplicates
from fleetledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fleetledger.llm.sketches import SimilarityConfig, union_sketch_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    min_reachable_ids,
    with_conflicting_columns,
    tokenize,
)


def brute_force_duplicates(
    texts: list[str | None], shingle_size: int
) -> dict[int, tuple]:
    word_lists = [tokenize(text) for text in texts]
    shingle_sets = [
        (
            {
                tuple(w[i : i + shingle_size])
                for i in range(max(len(w) - shingle_size + 1, 1))
            }
            if w
            else set()
        )
        for w in word_lists
    ]
    neighbours = {
        i: [
            j
            for j, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= 80 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    }
    return {
        i: (i, len(shingle_sets[i]), component_id, component_id == i)
        for i, component_id in min_reachable_ids(neighbours).items()
    }


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str | None]:
    """Generate exact duplicates, a chain of successive edits, near-threshold variants and boilerplate-heavy texts."""
    rng = random.Random(1)
    edit_chain = [random_text(1, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    near_threshold = [
        apply_random_edits(random_text(2, 150), rng.randint(2, 4), rng)
        for _ in range(120)
    ]
    boilerplate = [
        f"{random_text(3, 80)} {random_text(100 + i, rng.randint(9, 25))}"
        for i in range(80)
    ]
    short = ["a b", "A  B\n", "a b c", "b a", "É", "é", "x x x x x x x", "x x x x x"]
    unrelated = [random_text(500 + i, rng.randint(1, 90)) for i in range(40)]
    texts = [
        *edit_chain,
        *near_threshold,
        *boilerplate,
        *short,
        *unrelated,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[random_text(4, 40)] * 100,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "tile_size"), [(4, 512), (5, 16)])
def test_groups_match_brute_force(spark, size, tile_size):
    texts = make_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts)),
        SimilarityConfig(size),
        tile_size=tile_size,
    )
    assert collect_by_id(groups_df) == brute_force_duplicates(texts, size)


def test_groups_match_brute_force_at_large_scale(spark, at_large_scale):
    texts = make_near_duplicate_texts()
    assert collect_by_id(
        near_duplicate_groups(documents(spark, texts), SimilarityConfig(4), tile_size=8)
    ) == brute_force_duplicates(texts, 4)


def test_templated_pages_avoid_pairwise_comparison(spark, monkeypatch):
    def record_tile_sizes(*args):
        tiles_df = original_unsettled_tiles(*args)
        tile_sizes.extend(len(tile.members) for tile in tiles_df.collect())
        return tiles_df

    tile_sizes = []
    original_unsettled_tiles = near_duplicates._unsettled_tiles
    monkeypatch.setattr(near_duplicates, "_unsettled_tiles", record_tile_sizes)
    texts = [
        " ".join([random_text(1, 104), *(f"w{page}-{i}" for i in range(5 + page % 60))])
        for page in range(600)
    ]
    assert collect_by_id(
        near_duplicate_groups(documents(spark, texts), tile_size=32)
    ) == brute_force_duplicates(texts, 5)
    assert sum(tile_sizes) < len(texts)


def test_similarity_threshold_is_inclusive_lower_bound(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    shingle_counts = {
        "a": (5, 4),
        "b": (4, 3),
        "c": (1_000, 800),
        "d": (1_000, 799),
        "e": (70, 56),
    }
    texts = [
        make_text(prefix, count)
        for prefix, pair in shingle_counts.items()
        for count in pair
    ]
    groups = collect_by_id(near_duplicate_groups(documents(spark, texts)))
    assert [groups[i].component_id for i in range(10)] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 8]


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = random_text(1, 50)
    df = with_conflicting_columns(
        documents(
            spark,
            [text, text, text.upper(), None, None, text],
            ids=[3, 3, 9, 4, 5, None],
        )
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(map(str, (row.doc_id for row in deduplicated_df.collect()))) == [
        "3",
        "4",
        "5",
        "None",
    ]


def test_no_documents(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_union_sketch_counts_shared_values_in_bottom_k():
    shared_count, retained_count = union_sketch_counts(
        np.array([[1, 2, 5, 9]]), np.array([[2, 3, 5, 9]])
    )
    assert (shared_count.item(), retained_count.item()) == (2, 4)


def test_rejects_config_that_would_miss_matches():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.1, sketch_size=16)
