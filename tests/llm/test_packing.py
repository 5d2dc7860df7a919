"""Test token IDs against the tokenizer, placement against the sum-of-squares objective, and packing round trips."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from fleetledger.llm.tokens import BatchEncoder, read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r.,!?'-7aZé字😀\xa0\x1c\x85\u2003",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return BatchEncoder(
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    )


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_token_ids_match_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_each_placement_minimises_sum_of_squares():
    def sum_of_squares(fill_levels):
        return sum(
            count**2
            for level, count in Counter(fill_levels.values()).items()
            if 0 < level < 20
        )

    rng = random.Random(0)
    packer = SumOfSquaresPacker(20, max_padding=1)
    fill_levels = Counter()
    for _ in range(300):
        size = rng.randint(1, 20)
        candidates = [
            sequence_id
            for sequence_id in [*fill_levels, -1]
            if fill_levels[sequence_id] + size <= 20
        ]
        min_cost = min(
            sum_of_squares(fill_levels + Counter({sequence_id: size}))
            for sequence_id in candidates
        )
        [(start, length, sequence_id, offset)] = packer.add(size)
        assert (start, length, offset) == (0, size, fill_levels[sequence_id])
        fill_levels[sequence_id] += size
        assert sum_of_squares(fill_levels) == min_cost


def test_padding_stays_small_when_no_two_documents_fit_together():
    packer = SumOfSquaresPacker(100, max_padding=0.01)
    assert (
        sum(length for _ in range(1_000) for _, length, _, _ in packer.add(51))
        == 51_000
    )
    assert packer.sequences <= 510 / 0.99 + 1


def test_sequences_contain_every_token_exactly_once(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed * 7 % 190) for seed in range(200)),
    ]
    chunks_df = pack_documents(
        with_conflicting_columns(documents(spark, texts)).repartition(3, "doc_id"),
        capacity=256,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, capacity=256, pad_id=9).collect()
    }

    tokens_by_doc = defaultdict(list)
    fill_levels = Counter()
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        tokens_by_doc[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.offset):
        assert (chunk.offset, chunk.doc_tokens) == (
            fill_levels[chunk.sequence_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        fill_levels[chunk.sequence_id] += chunk.length

    assert tokens_by_doc == {
        i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        for i, t in enumerate(texts)
    }
    assert max(fill_levels.values()) <= 256
    assert fill_levels.total() > 0.98 * 256 * len(fill_levels)


@pytest.mark.parametrize(
    ("text", "ids"),
    [("a b c", [64, 275, 269, 1]), ("a b", [64, 275, 1, 9, 9, 9, 9, 9])],
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, ids):
    sequences_df = assemble_sequences(
        pack_documents(documents(spark, [text]), capacity=8), capacity=8, pad_id=9
    )
    assert np.frombuffer(sequences_df.first().ids, "<u4").tolist() == ids


def test_packs_every_row_including_duplicate_and_null_ids(spark):
    assert (
        pack_documents(documents(spark, ["a", "a", "b"], ids=[1, 1, None])).count() == 3
    )
    assert pack_documents(documents(spark, [])).collect() == []
