"""Language identification with a byte-level convolutional network (based on Kim, 2014).

Each text is split into fixed-length windows. A window's byte embeddings are convolved with filters of several widths,
max-pooled and passed to a softmax layer. A text's log-probabilities are the mean over all its windows, weighted by
their length in bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import Adam, concat_ranges, sum_rows
from fleetledger.llm.frames import broadcast, sampling_key, select_texts
from fleetledger.llm.text import slice_batches, concat_utf8
from fleetledger.operators.skew import lookup
from fleetledger.sources.scratch import materialize

UNDETERMINED = "und"

WINDOW_BYTES = 96
_EXCERPT_CHARACTERS = 4 * WINDOW_BYTES
_FILTER_WIDTHS = np.repeat([2, 3, 5], 16)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_EMBEDDING_DIM = 8

# All filters are stored in one matrix; this mask zeroes the weights beyond each filter's width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None] // _EMBEDDING_DIM
    < _FILTER_WIDTHS
).astype(np.float32)

# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class ByteNetwork:
    """Weights of the byte-level CNN and the language label of each output."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> "ByteNetwork":
        """Initialise a network with random embeddings and filters that predicts all languages as equally likely."""
        return cls(
            languages,
            embedding=rng.standard_normal((256, _EMBEDDING_DIM), np.float32) / 2,
            filters=rng.standard_normal(_FILTER_MASK.shape, np.float32)
            * _FILTER_MASK
            / 4,
            filter_bias=np.zeros(len(_FILTER_WIDTHS), np.float32),
            output=np.zeros((len(_FILTER_WIDTHS), len(languages)), np.float32),
            output_bias=np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log-probability of each language for each window."""
        batches = np.array_split(windows, len(windows) // _WINDOWS_PER_BATCH + 1)
        pooled = np.concatenate(
            [self._responses(batch)[1].max(axis=0) for batch in batches]
        )
        return _log_softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of :meth:`parameters`."""
        patches, responses = self._responses(windows)
        rows = np.arange(len(windows))[:, None]
        max_positions = responses.argmax(axis=0)
        hidden = np.maximum(responses.max(axis=0) + self.filter_bias, 0)
        d_logits = np.exp(_log_softmax(hidden @ self.output + self.output_bias))
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.output.T) * (hidden > 0)
        byte_ids = windows[
            rows[..., None], max_positions[..., None] + np.arange(_MAX_FILTER_WIDTH)
        ]
        d_embedding = sum_rows(
            byte_ids.ravel(),
            (d_pooled[..., None] * self.filters.T).reshape(-1, _EMBEDDING_DIM),
            256,
        )
        d_filters = (
            np.einsum("wfp,wf->pf", patches[max_positions, rows], d_pooled)
            * _FILTER_MASK
        )
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each full text and its probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        data, offsets = concat_utf8(texts)
        sizes = np.diff(offsets)
        window_counts = -(-sizes // WINDOW_BYTES)
        rows = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[rows] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        weights = np.minimum(offsets[rows + 1] - starts, WINDOW_BYTES) / sizes[rows]
        scores = (
            self.log_probabilities(
                _windows(_sliding_windows(data), starts, offsets[rows + 1])
            )
            * weights[:, None]
        )
        probabilities = np.exp(_log_softmax(sum_rows(rows, scores, len(texts))))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        labels = np.where(has_letter, probabilities.argmax(axis=1), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(labels),
            probabilities.max(axis=1) * has_letter,
        )

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the convolution outputs, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(
            len(windows), windows.shape[1] * _EMBEDDING_DIM
        )
        patches = (
            sliding_window_view(embedded, len(self.filters), axis=1)[
                :, ::_EMBEDDING_DIM
            ]
            .transpose(1, 0, 2)
            .copy()
        )
        responses = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, responses.reshape(
            len(patches), len(windows), len(_FILTER_WIDTHS)
        )


def fit_language_id(
    labelled: DataFrame,
    *,
    max_examples: int = 20_000,
    steps: int = 1_000,
    seed: int = 0,
) -> ByteNetwork:
    """Train on the rows (``doc_id``, ``text``, ``lang``) that have a language label and non-empty text.

    Uses a sample of at most ``max_examples`` documents, stratified evenly by language so that rare languages are
    represented. Each document contributes one excerpt from a pseudo-random offset. Each training step samples
    languages, then excerpts, then windows, truncating some windows to simulate short texts.
    """
    sample = _sample_excerpts(labelled, max_examples).toArrow().sort_by("lang")
    languages, first_rows, counts = np.unique(
        sample["lang"].to_pylist(), return_index=True, return_counts=True
    )
    data, offsets = concat_utf8(sample["text"].combine_chunks())
    window_view = _sliding_windows(data)

    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(languages.tolist(), rng)
    optimiser = Adam(network.parameters())
    for step in range(steps if len(languages) > 1 else 0):
        labels = rng.integers(len(languages), size=_WINDOWS_PER_BATCH)
        rows = first_rows[labels] + rng.integers(counts[labels])
        starts = rng.integers(
            offsets[rows],
            np.maximum(offsets[rows + 1] - WINDOW_BYTES // 2, offsets[rows] + 1),
        )
        ends = np.minimum(
            offsets[rows + 1],
            starts + rng.integers(_MAX_FILTER_WIDTH, 3 * WINDOW_BYTES, len(rows)),
        )
        gradients = network.gradients(_windows(window_view, starts, ends), labels)
        optimiser.step(gradients, rate=0.02 * (1 - step / steps))
    return network


def identify_language(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its probability ``score`` for each row.

    Ties go to the language that sorts first. Texts that are null or contain no letters are labelled ``und`` with a
    score of 0, as are all texts if the network has no languages.
    """
    broadcast_network = broadcast(documents.sparkSession, network)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            languages, scores = broadcast_network.value.predict(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return select_texts(documents).mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def _sample_excerpts(labelled: DataFrame, max_examples: int) -> DataFrame:
    examples = select_texts(labelled, F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = materialize(examples.groupBy("lang").count())
    # The sampling key times the language's document count approximates a document's rank within that language.
    ranked = lookup(examples, lang_counts, "lang").withColumn(
        "rank", sampling_key() * F.col("count")
    )
    start = (
        F.pmod(
            F.hash("doc_id"),
            F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1)),
        )
        + 1
    )
    return (
        ranked.filter(
            (F.col("rank") * lang_counts.count() < max_examples) & (F.col("text") != "")
        )
        .select(
            "rank",
            "lang",
            F.substring("text", start, _EXCERPT_CHARACTERS).alias("text"),
        )
        .orderBy("rank", "lang", "text")
        .limit(max_examples)
    )


def _sliding_windows(data: bytes) -> np.ndarray:
    """Return a view of the lower-cased window at each byte offset, with extra trailing bytes for the widest filter."""
    size = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    return sliding_window_view(
        np.frombuffer(data.lower() + bytes(size), np.uint8), size
    )


def _windows(
    window_view: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.where(
        np.arange(window_view.shape[1]) < (ends - starts)[:, None],
        window_view[starts],
        _PADDING_BYTE,
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
