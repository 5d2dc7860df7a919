"""Tests for vectorised tokenisation and hashing, sampling, and connected components."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.frames import sample_rows, sample_texts
from fleetledger.llm.graph import smallest_reachable
from fleetledger.llm.text import (
    ALPHANUMERIC,
    NON_SPACE,
    Words,
    ngram_hashes,
    slice_batches,
)
from tests.llm.corpora import documents, tokenize

TEXTS = st.lists(
    st.none()
    | st.text("aAbB1 \t\n\x0b\x00\x1f.É字", max_size=40)
    | st.text(max_size=20),
    max_size=6,
)
PATTERNS = {
    NON_SPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(database=None, deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_words_match_regex_tokens_and_hash_without_collisions(texts, alphabet):
    expected = [tokenize(text, PATTERNS[alphabet]) for text in texts]
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], alphabet)
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, [])
    assert words.counts().tolist() == [len(tokens) for tokens in expected]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_hashes_depend_on_every_byte_and_on_order():
    tokens = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 24,
        "a" * 24 + "\x00",
        "a",
        "a\x00",
    ]
    hashes = Words.of(pa.array([" ".join(tokens)]), NON_SPACE).hashes()
    assert len(set(hashes)) == len(tokens)
    assert ngram_hashes(hashes[:2], 2) != ngram_hashes(hashes[1::-1], 2)
    assert ngram_hashes(hashes, 3, np.array([2])) == ngram_hashes(hashes, 3)[2]


def test_slice_batches_preserves_rows_and_limits_slice_size():
    batch = pa.record_batch({"text": ["a" * 300, None, "b" * 5_000, *["c" * 200] * 20]})
    slices = list(slice_batches([batch, batch[:0]], slice_bytes=1_000))
    assert pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
    assert all(0 < len(batch_slice) <= 4 for batch_slice in slices)


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = documents(spark, ["ten bytes."] * 500 + ["x" * 2_000, None])
    samples = [
        sample_texts(sample_rows(df.repartition(num_partitions), 80), 80, 500).toArrow()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 50


@pytest.mark.parametrize("length", [0, 10, 120])
def test_connected_components_are_labelled_with_min_node_id(
    spark, at_large_scale, length
):
    edges_df = spark.createDataFrame(
        [(node - 7, node - 5) for node in range(length)], "a bigint, b bigint"
    )
    expected = {node - 7: node % 2 - 7 for node in range(length + 2)} if length else {}
    assert dict(smallest_reachable(edges_df).collect()) == expected
