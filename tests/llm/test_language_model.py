"""Test the language model's counts, normalisation, gradients and held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetledger.llm.language_model import fit_language_model, score_documents
from fleetledger.llm.log_bilinear import LogBilinear
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    tokenize,
)


def chained(seed: int, length: int = 100) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [0]
    while len(word_ids) < length:
        word_ids.append((word_ids[-1] * 2 + rng.randrange(2)) % 29)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def random_network() -> LogBilinear:
    network = LogBilinear.untrained(
        np.arange(1, 8) / 28, context_count=5, dimensions=3, seed=0
    )
    return network.with_flat(
        np.random.default_rng(0).standard_normal(len(network.flat()))
    )


def test_counts_and_base_scores_are_exact_regardless_of_broadcast_size(spark):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 60).title() for seed in range(40)),
    ]
    texts = [*training_texts, "never seen", random_text(99, 50)]
    counts = Counter(
        token for text in training_texts for token in [*tokenize(text), None]
    )
    total = counts.total()

    results = []
    for head_size in (16, 10_000):
        model = fit_language_model(
            documents(spark, training_texts),
            outputs=16,
            contexts=8,
            head_size=head_size,
        )
        results.append(
            collect_by_id(
                score_documents(
                    with_conflicting_columns(documents(spark, texts)), model
                )
            )
        )
    for doc_id, text in enumerate(texts):
        tokens = [*tokenize(text), None]
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        expected = (
            doc_id,
            len(tokens),
            in_vocab_count,
            total,
            base_score,
            results[0][doc_id].score,
        )
        assert all(
            tuple(result[doc_id]) == pytest.approx(expected, rel=1e-9)
            for result in results
        )


def test_learns_word_order(spark):
    model = fit_language_model(
        documents(spark, map(chained, range(400))).repartition(3)
    )
    held_out_text = chained(1_000)
    shuffled_text = " ".join(random.Random(0).sample(held_out_text.split(), 100))
    scores = collect_by_id(
        score_documents(documents(spark, [held_out_text, shuffled_text]), model)
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert 100 * math.log10(0.5) > scores[0].score > scores[0].base_score / 2
    assert scores[1].score < scores[1].base_score


def test_probabilities_sum_to_one_for_every_context():
    network = random_network()
    examples = np.indices((5, 5, 7)).reshape(3, -1)
    probabilities = np.exp(
        network.log_probabilities(examples, network.log_normalisers())
    ).reshape(25, 7)
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_contrastive_loss_gradients_match_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    examples = rng.integers(5, size=(3, 6))
    noise = rng.integers(7, size=(2, 4))

    def loss(flat_params: np.ndarray) -> float:
        contexts, positions, words, biases = (
            param.astype(float) for param in network.with_flat(flat_params).parameters()
        )
        total = 0.0
        for (prev1, prev2, target), noise_samples in zip(
            examples.T, noise.repeat(3, axis=0)
        ):
            logits = (
                words
                @ (contexts[prev1] * positions[0] + contexts[prev2] * positions[1])
                + biases
                - math.log(4)
            )
            total += (
                np.logaddexp(0, -logits[target])
                + np.logaddexp(0, logits[noise_samples]).sum()
            )
        return total

    flat_params = network.flat()
    numerical_gradients = [
        (loss(flat_params + step) - loss(flat_params - step)) / 0.002
        for step in 0.001 * np.eye(len(flat_params))
    ]
    assert np.concatenate(
        network.gradients(examples, noise), axis=None
    ) == pytest.approx(numerical_gradients, abs=0.01)


def test_empty_tables_and_duplicate_rows(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    scored_rows = score_documents(
        documents(spark, ["a b"] * 3, ids=[1, 1, None]), model
    ).collect()
    assert [row[1:] for row in scored_rows] == [
        pytest.approx((3, 0, 0, 0, 0), abs=1e-5)
    ] * 3
