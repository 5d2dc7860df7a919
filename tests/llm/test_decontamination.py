"""Test benchmark overlap detection against a brute-force n-gram search."""

import random

import numpy as np
import pytest

from fleetledger.llm.decontamination import benchmark_overlap, drop_contaminated, winnow
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def brute_force_contamination(text, items):
    words = tokenize(text, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_words = tokenize(item, WORD_PATTERN)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_overlap_matches_brute_force(spark, shard_bytes):
    rng = random.Random(0)
    items = [(i, random_text(i, i)) for i in range(1, 24)] + [
        (30, "z " * 40),
        (31, None),
        (32, "?!"),
        (None, random_text(40, 15)),
    ]
    items += [items[15], (100, items[15][1])]
    texts = [*EDGE_CASE_TEXTS, items[20][1][:40], items[20][1][40:]]
    for seed in range(150):
        parts = [random_text(1_000 + seed, rng.randrange(300))]
        for _, item in rng.choices(items, k=rng.randrange(4)):
            parts.append(
                ", ".join((item or "").upper().split()[rng.choice([0, 0, 1, 3]) :])
            )
        texts.append("\n".join(rng.sample(parts, len(parts))))

    df = with_conflicting_columns(documents(spark, texts))
    overlaps = collect_by_id(
        benchmark_overlap(
            df,
            with_conflicting_columns(benchmark(spark, items)),
            shard_bytes=shard_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        row = overlaps[doc_id]
        hit_positions = {
            position for start, end in row.spans for position in range(start, end)
        }
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(text, items)
        assert row.n_hit == len(hit_positions)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_drops_rows_at_exactly_five_percent_overlap_including_duplicates(spark):
    item = " ".join(f"q{i}" for i in range(13))
    at_threshold, below_threshold = (
        f"{item} {random_text(1, length)}" for length in (247, 248)
    )
    df = with_conflicting_columns(
        documents(
            spark, [at_threshold, at_threshold, below_threshold, None], ids=[1, 1, 2, 3]
        )
    )
    filtered_df = drop_contaminated(df, benchmark(spark, [(1, item)]))
    assert filtered_df.columns == df.columns
    assert set(collect_by_id(filtered_df)) == {2, 3}


def test_join_path_finds_overlap_in_skewed_corpus(spark, at_large_scale):
    items = [(i, random_text(i, 30)) for i in range(20)]
    texts = [
        f"{random_text(100 + seed, 5)} {'' if seed % 3 else items[0][1]}"
        for seed in range(300)
    ]
    df = documents(spark, [*texts, texts[0], texts[0]], ids=[*range(300), 0, None])
    overlaps = collect_by_id(
        benchmark_overlap(df, benchmark(spark, items), shard_bytes=1_000)
    )
    assert {i: (row.n_hit, row.item_ids) for i, row in overlaps.items()} == {
        i: (0, []) if i % 3 else (30, ["0"]) for i in range(300)
    }


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2])
def test_empty_tables(spark, shard_bytes):
    def collect_overlap(texts, items):
        return benchmark_overlap(
            documents(spark, texts), benchmark(spark, items), shard_bytes=shard_bytes
        ).collect()

    assert collect_overlap([], [(1, "a b")]) == []
    assert (
        collect_overlap(["a b"], [])
        == collect_overlap(["a b"], [(1, "?!?")])
        == [(0, 2, [], [], 0, False)]
    )


def test_winnowing_keeps_about_a_quarter_of_the_hashes():
    hashes = np.random.default_rng(0).integers(1 << 63, size=20_000, dtype=np.uint64)
    assert len(set(winnow(hashes, 13))) == pytest.approx(len(hashes) / 4, rel=0.05)
