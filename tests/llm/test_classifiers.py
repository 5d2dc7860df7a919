"""Test toxicity classification and language identification on held-out text."""

import random

import numpy as np
import pytest

from fleetledger.llm.language_id import (
    WINDOW_BYTES,
    ByteNetwork,
    fit_language_id,
    identify_language,
)
from fleetledger.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    fit_toxicity_to_reviews,
    risk_gradients,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["grumbleworm", "snarkfish", "blurg", "fuzzwit"]
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ak ol im en us", "cc": "жа ло ми не су"}


def comment(seed: int) -> str:
    """Generate a comment, which is toxic if ``seed`` is a multiple of 5."""
    rng = random.Random(seed)
    words = random_text(seed, rng.randint(10, 200)).split()
    words += rng.choices(INSULTS, k=0 if seed % 5 else 2 + len(words) // 50)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Fit a model with a third of the toxic comments labelled. A third of all rows duplicate one non-toxic text."""
    corpus_df = documents(
        spark, [*map(comment, range(1_000)), *[comment(1)] * 500, *EDGE_CASE_TEXTS]
    )
    positives_df = spark.createDataFrame(
        [(i,) for i in [*range(0, 1_000, 15), 0, None, 1_500]], "doc_id bigint"
    )
    return fit_toxicity(with_conflicting_columns(corpus_df), positives_df, prior=0.2)


def test_toxicity_model_classifies_held_out_comments(spark, toxicity_model):
    seeds = range(2_000, 2_300)
    scores = collect_by_id(
        score_toxicity(documents(spark, map(comment, seeds), ids=seeds), toxicity_model)
    )
    assert sum((scores[seed].score >= 0.5) != (seed % 5 == 0) for seed in seeds) <= 3


def test_drop_toxic_scans_full_text_and_keeps_edge_case_rows(spark, toxicity_model):
    text_with_toxic_suffix = f"{random_text(1, 20_000)} {' '.join(INSULTS * 300)}"
    df = with_conflicting_columns(
        documents(
            spark,
            [text_with_toxic_suffix, *EDGE_CASE_TEXTS],
            ids=[1] * len(EDGE_CASE_TEXTS) + [None],
        )
    )
    filtered_df = drop_toxic(df, toxicity_model)
    assert filtered_df.columns == df.columns
    assert [row.text for row in filtered_df.collect()] == EDGE_CASE_TEXTS
    assert all(
        0 <= row.score <= 1 for row in score_toxicity(df, toxicity_model).collect()
    )


def test_short_stem_generalises_from_four_examples_to_unseen_suffixes(spark):
    def make_inflected_text(seed: int) -> str:
        return " ".join(
            [
                random_text(seed, 100),
                *(f"zorg{chr(ord('a') + (seed + i) % 26)}{seed}" for i in range(3)),
            ]
        )

    def make_corpus(seeds: range):
        return documents(
            spark,
            [
                random_text(seed, 100) if seed % 10 else make_inflected_text(seed)
                for seed in seeds
            ],
            ids=seeds,
        )

    model = fit_toxicity(
        make_corpus(range(200)), spark.range(0, 40, 10).toDF("doc_id"), prior=0.1
    )
    held_out_seeds = range(1_000, 1_100)
    assert set(collect_by_id(drop_toxic(make_corpus(held_out_seeds), model))) == {
        seed for seed in held_out_seeds if seed % 10
    }


def test_word_repeated_in_single_positive_example_does_not_affect_score(spark):
    corpus_df = documents(
        spark, [f"{comment(0)} {'teapot ' * 150}", *map(comment, range(1, 500))]
    )
    model = fit_toxicity(corpus_df, spark.range(0, 500, 10).toDF("doc_id"), prior=0.2)
    scores = collect_by_id(
        score_toxicity(documents(spark, ["teapot " * 20, ""]), model)
    )
    assert scores[0].score == scores[1].score < 0.5


def test_negative_risk_reverses_gradient_direction():
    normal_gradients = risk_gradients(np.array([1.0]), np.array([1.0, -1.0]), prior=0.5)
    overfitted_gradients = risk_gradients(
        np.array([9.0]), np.array([-9.0, -9.0]), prior=0.5
    )
    assert [
        np.sign(gradient[0]) for gradient in (*normal_gradients, *overfitted_gradients)
    ] == [-1, 1, 1, -1]


@pytest.mark.parametrize("texts", [[], ["some text", None]])
@pytest.mark.parametrize("reviews", [[], [(0, 0), (1, None)], [(0, 1), (1, 0), (2, 0)]])
def test_drop_toxic_keeps_all_rows_with_insufficient_training_data(
    spark, texts, reviews
):
    model = fit_toxicity_to_reviews(
        documents(spark, texts),
        spark.createDataFrame(reviews, "doc_id bigint, toxic int"),
    )
    assert drop_toxic(documents(spark, texts), model).count() == len(texts)


@pytest.fixture(scope="module")
def network(spark):
    languages = ["aa"] * 150 + ["bb", "cc"] * 20
    texts = [
        random_text(seed, 40, SYLLABLES[language])
        for seed, language in enumerate(languages)
    ]
    df = documents(
        spark, [*texts, None, "", "no label"], lang=[*languages, "dd", "dd", None]
    )
    return fit_language_id(with_conflicting_columns(df), steps=200)


def test_distinguishes_languages_with_same_alphabet(spark, network):
    languages = list(SYLLABLES) * 30
    texts = [
        random_text(900 + seed, 3 + seed, SYLLABLES[language])
        for seed, language in enumerate(languages)
    ]
    predictions = collect_by_id(identify_language(documents(spark, texts), network))
    assert [predictions[i].lang_pred for i in range(len(texts))] == languages


def test_sampling_retains_rare_language(spark):
    df = documents(spark, ["text"] * 2_001, lang=["aa"] * 2_000 + ["bb"])
    assert fit_language_id(df, max_examples=20, steps=1).languages == ["aa", "bb"]


def test_language_id_uses_full_text_and_is_undetermined_without_letters(spark, network):
    mostly_bb_text = f"{random_text(1, 3_000, SYLLABLES['aa'])} {random_text(2, 9_000, SYLLABLES['bb'])}"
    predictions = collect_by_id(
        identify_language(
            with_conflicting_columns(
                documents(spark, [mostly_bb_text, "12 + 3 😀", *EDGE_CASE_TEXTS])
            ),
            network,
        )
    )
    assert predictions[0].lang_pred == "bb"
    assert [i for i, row in sorted(predictions.items()) if row[1:] == ("und", 0)] == [
        1,
        2,
        3,
        4,
        7,
    ]
    assert all(
        row.lang_pred in (*SYLLABLES, "und") and 0 <= row.score <= 1
        for row in predictions.values()
    )


@pytest.mark.parametrize(
    ("languages", "expected"), [([], ("und", 0)), (["aa"], ("aa", 1))]
)
def test_fewer_than_two_languages(spark, languages, expected):
    model = fit_language_id(documents(spark, ["text"] * len(languages), lang=languages))
    assert (
        identify_language(documents(spark, ["a", "a"], ids=[1, 1]), model).collect()
        == [(1, *expected)] * 2
    )
    assert identify_language(documents(spark, [None]), model).collect() == [
        (0, "und", 0)
    ]
    assert identify_language(documents(spark, []), model).collect() == []


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_model = ByteNetwork.untrained(["aa", "bb"], rng)
    model = ByteNetwork(
        initial_model.languages,
        *(param.astype(float) for param in initial_model.parameters()),
    )
    model.output[:] = rng.standard_normal(model.output.shape)
    windows = rng.integers(256, size=(4, WINDOW_BYTES + 4))
    labels = np.array([0, 1, 1, 0])

    def loss() -> float:
        return -model.log_probabilities(windows)[np.arange(4), labels].mean()

    for param, gradient in zip(model.parameters(), model.gradients(windows, labels)):
        loss_before = loss()
        param += 1e-7 * gradient
        assert loss() - loss_before == pytest.approx(
            1e-7 * (gradient**2).sum(), rel=1e-3
        )
