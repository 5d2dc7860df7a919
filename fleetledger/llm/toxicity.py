"""A toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderation yields toxic examples but very few confirmed negatives. Unlabelled text contains both classes, so given the
class prior, the negative risk is the unlabelled risk minus the contribution of the positives. Overfitting drives that
estimate below zero; the non-negative estimator corrects this with a gradient ascent step whenever it happens.

The model is linear in the densities of selected terms: whole words, and word prefixes to cover inflections. Weights
are non-negative, so benign words cannot cancel out toxic ones. Spark selects the terms and converts the examples to a
small sparse matrix, on which NumPy minimises the risk.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetledger.llm.arrays import (
    Adam,
    distinct,
    flatten_lists,
    build_list_array,
    sigmoid,
)
from fleetledger.llm.frames import (
    broadcast,
    low_resource_settings,
    sample_rows,
    sample_texts,
    select_texts,
)
from fleetledger.llm.text import (
    ALPHANUMERIC,
    Words,
    ngram_hashes,
    span_hashes,
    slice_batches,
)
from fleetledger.sources.scratch import materialize, temporary_scratch

_STEM_BYTES = range(4, 9)
_NO_TERM = 0
_MAX_TERMS = 50_000

# Caps a text's weight at this many words during term selection. Longer texts are down-weighted, not truncated.
_EVIDENCE_WORDS = 200

# Added to the word count when computing densities, so that a single word cannot dominate a short text.
_SMOOTHING_WORDS = 100

# Subtracted from a prefix's count in each text, since a single match is often a benign word with the same prefix.
_STEM_DISCOUNT = 0.5

# In a large sample even common words differ significantly, so a term must also exceed this lift in toxic text.
_MIN_LIFT = 1.25

_TRAINING_STEPS = 400
_PENALTY = 0.02

_FEATURES_SCHEMA = pa.schema(
    {
        "confirmed": pa.bool_(),
        "family": pa.int64(),
        "columns": pa.list_(pa.int64()),
        "densities": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over hashed terms. ``bias`` is the log-odds for a text that contains none of them."""

    terms: pd.Index
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each full text from 0 to 1, where higher means more likely to be toxic."""
        rows, columns, densities = _term_densities(texts, self.terms)
        return sigmoid(
            np.bincount(rows, densities * self.weights[columns], len(texts)) + self.bias
        )


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Fit a model using documents whose ``doc_id`` is in ``confirmed`` as positives and all documents as unlabelled.

    ``prior`` is the fraction of all documents that are toxic. Each set is sampled to at most ``max_examples``
    documents and ``max_bytes`` of text, then deduplicated. If no positive example contains any words, the model
    predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the class prior is a share from 0 to 1")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    with temporary_scratch(documents.sparkSession), low_resource_settings(
        documents.sparkSession
    ):
        examples = materialize(
            _sample_examples(documents, confirmed, max_examples, max_bytes)
        )
        n_positive, positive_words, unlabelled_words = examples.selectExpr(
            "count_if(confirmed)",
            "sum(weight) FILTER (WHERE confirmed)",
            "sum(weight) FILTER (WHERE NOT confirmed)",
        ).first()
        if not positive_words or not unlabelled_words:
            return ToxicityModel(
                pd.Index([], dtype=np.int64), np.zeros(0), math.log(prior / (1 - prior))
            )
        selected_terms = _select_discriminative_terms(
            examples, n_positive, positive_words / unlabelled_words
        ).toArrow()
        terms = pd.Index(selected_terms["term"].to_numpy())
        features = (
            _extract_features(examples, terms)
            .toArrow()
            .sort_by([("confirmed", "descending"), ("family", "ascending")])
        )
    return ToxicityModel(
        terms,
        *_minimise_risk(
            features, n_positive, selected_terms["scale"].to_numpy(), prior
        ),
    )


def fit_toxicity_to_reviews(
    documents: DataFrame, reviews: DataFrame, **options
) -> ToxicityModel:
    """Fit a model from spot checks (``doc_id``, ``toxic``). Rows labelled 1 are positives; their rate is the prior.

    Documents reviewed as non-toxic are not used as negative examples. Null labels are ignored.
    """
    labels = reviews.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("confirmed")
    )
    prior = labels.selectExpr("avg(int(confirmed))").first()[0] or 0.0
    return fit_toxicity(documents, labels.where("confirmed"), prior, **options)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. Null or empty texts score the same as texts with no known terms."""
    return select_texts(documents).select(
        "doc_id", _score_column(documents.sparkSession, model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return documents.where(_score_column(documents.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = broadcast(spark, model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return toxicity(F.col("text").cast("string"))


def _minimise_risk(
    features: pa.Table, n_positive: int, scales: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit and return the weights and bias. The first ``n_positive`` rows of ``features`` must be the positives."""
    (columns, offsets), (densities, _) = flatten_lists(
        features["columns"]
    ), flatten_lists(features["densities"])
    rows = np.repeat(np.arange(len(features)), np.diff(offsets))
    values = densities * scales[columns]
    weights = np.zeros(len(scales))
    bias = np.log([prior / (1 - prior)])
    optimiser = Adam([weights, bias])
    for step in range(_TRAINING_STEPS):
        logits = np.bincount(rows, values * weights[columns], len(features)) + bias
        logit_grads = np.concatenate(
            risk_gradients(logits[:n_positive], logits[n_positive:], prior)
        )
        grads = (
            np.bincount(columns, values * logit_grads[rows], len(scales))
            + _PENALTY * prior / n_positive * weights
        )
        optimiser.step(
            [grads, logit_grads.sum(keepdims=True)],
            rate=0.1 * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights * scales, bias.item()


def risk_gradients(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nnPU logistic loss gradients with respect to the positive and unlabelled logits.

    These are gradients of the total risk unless the negative risk is below zero; then descending them raises that term.
    """
    unlabelled_grads = sigmoid(unlabelled) / len(unlabelled)
    if np.logaddexp(0, unlabelled).mean() < prior * np.logaddexp(0, positive).mean():
        return prior * sigmoid(positive) / len(positive), -unlabelled_grads
    return np.full(len(positive), -prior / len(positive)), unlabelled_grads


def _sample_examples(
    documents: DataFrame, confirmed: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample positive (``confirmed``) and unlabelled rows, each with one ``text`` and ``weight`` per ``family``."""
    texts = select_texts(documents)
    positive_ids = sample_rows(confirmed.select("doc_id"), max_examples)
    samples = {
        True: texts.join(F.broadcast(positive_ids), "doc_id", "left_semi"),
        False: sample_rows(texts, max_examples),
    }
    positive, unlabelled = (
        sample_texts(df, max_examples, max_bytes).withColumn(
            "confirmed", F.lit(is_confirmed)
        )
        for is_confirmed, df in samples.items()
    )
    return (
        positive.union(unlabelled)
        .repartition("doc_id")
        .mapInArrow(
            _assign_duplicate_groups,
            "doc_id bigint, text string, confirmed boolean, family bigint, weight bigint",
        )
        .groupBy("confirmed", "family")
        .agg(F.min_by(F.struct("text", "weight"), F.struct("doc_id")).alias("first"))
        .select("confirmed", "family", "first.*")
    )


def _assign_duplicate_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``weight`` and a dedup key (``family``) from the three smallest bigram hashes. Drop texts with no words."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], ALPHANUMERIC)
        word_hashes = np.split(words.hashes(), words.bounds[1:-1])
        keys = np.array(
            [
                distinct(ngram_hashes(hashes, 1 + (len(hashes) > 1)))[:3].sum()
                for hashes in word_hashes
            ]
        )
        keyed_batch = batch.append_column("family", pa.array(keys.view(np.int64)))
        weights = np.minimum(words.counts(), _EVIDENCE_WORDS)
        yield keyed_batch.append_column("weight", pa.array(weights)).filter(weights > 0)


def _select_discriminative_terms(
    examples: DataFrame, n_positive: int, size_ratio: float
) -> DataFrame:
    """Select each ``term`` significantly overrepresented in positives, with a ``scale`` that grows with its lift.

    A term's log-likelihood ratio must exceed the penalty for one more parameter, as in the Bayesian information
    criterion (BIC).
    """
    observed = F.sum("confirmed")
    expected = (F.sum("unlabelled") + 1) * size_ratio
    llr = observed * F.log(observed / expected) - (observed - expected)
    bic_penalty = 1 + math.log(n_positive) / 2
    return (
        examples.mapInArrow(
            _count_terms, "term bigint, confirmed double, unlabelled double"
        )
        .groupBy("term")
        .agg((observed / expected).alias("lift"), llr.alias("evidence"))
        .where((F.col("lift") > _MIN_LIFT) & (F.col("evidence") > bic_penalty))
        .orderBy(F.desc("evidence"), "term")
        .limit(_MAX_TERMS)
        .select(
            "term",
            (F.log("lift") * (1 - bic_penalty / F.col("evidence"))).alias("scale"),
        )
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts for the positive and unlabelled examples in each batch slice.

    A text contributes at most one count per distinct word matching the term, so repetition adds no evidence.
    """
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], ALPHANUMERIC)
        word_codes, hashes = _hash_terms(words)
        row_word_keys, occurrences = np.unique(
            words.rows() << 32 | word_codes, return_counts=True
        )
        hashes = hashes[row_word_keys & 0xFFFFFFFF]
        row_word_idx, hash_idx = np.nonzero(hashes != _NO_TERM)
        term_codes, terms = pd.factorize(hashes[row_word_idx, hash_idx])
        row_term_idx, row_term_keys = pd.factorize(
            (row_word_keys[row_word_idx] >> 32) << 32 | term_codes
        )
        rows = row_term_keys >> 32
        weights = np.minimum(_EVIDENCE_WORDS / words.counts()[rows], 1)
        counts = np.minimum(
            np.bincount(row_term_idx),
            np.bincount(row_term_idx, occurrences[row_word_idx]) * weights,
        )
        is_confirmed = batch["confirmed"].to_numpy(zero_copy_only=False)[rows]
        totals = np.bincount(
            2 * (row_term_keys & 0xFFFFFFFF) + is_confirmed, counts, 2 * len(terms)
        )
        yield pa.record_batch(
            {"term": terms, "confirmed": totals[1::2], "unlabelled": totals[::2]}
        )


def _extract_features(examples: DataFrame, terms: pd.Index) -> DataFrame:
    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, *entries = _term_densities(batch["text"], terms)
            list_arrays = (
                build_list_array(rows, pa.array(values), len(batch))
                for values in entries
            )
            yield pa.record_batch(
                [batch["confirmed"], batch["family"], *list_arrays],
                schema=_FEATURES_SCHEMA,
            )

    return examples.mapInArrow(featurise, from_arrow_schema(_FEATURES_SCHEMA))


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's dictionary code and, per distinct word, the hashes of the word and its proper prefixes."""
    word_codes, hashes = pd.factorize(words.hashes())
    word_idx = np.empty(len(hashes), np.int64)
    word_idx[word_codes] = np.arange(len(word_codes))
    starts = words.starts[word_idx]
    ends = words.ends[word_idx]
    prefix_hashes = (
        np.where(
            ends - starts > size,
            ~span_hashes(words.data, starts, np.minimum(starts + size, ends)),
            _NO_TERM,
        )
        for size in _STEM_BYTES
    )
    return word_codes, np.column_stack([hashes, *prefix_hashes]).view(np.int64)


def _term_densities(
    texts: pa.Array, terms: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse document-term density matrix in COO format: rows, columns and values."""
    parts = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    row_offset = 0
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        words = Words.of(batch["text"], ALPHANUMERIC)
        word_codes, hashes = _hash_terms(words)
        term_idx = terms.get_indexer(hashes.ravel()).reshape(hashes.shape)
        matched = np.flatnonzero((term_idx >= 0).any(axis=1)[word_codes])
        columns = term_idx[word_codes[matched]]
        keys, occurrences = np.unique(
            (words.rows()[matched, None] << 32 | columns)[columns >= 0],
            return_counts=True,
        )
        rows = keys >> 32
        smoothed_lengths = words.counts() / _SMOOTHING_WORDS + 1
        discounts = np.where(
            np.isin(keys & 0xFFFFFFFF, columns[:, 0]), 0, _STEM_DISCOUNT
        )
        parts.append(
            (
                row_offset + rows,
                keys & 0xFFFFFFFF,
                (occurrences - discounts) / smoothed_lengths[rows],
            )
        )
        row_offset += len(batch)
    return tuple(map(np.concatenate, zip(*parts)))
