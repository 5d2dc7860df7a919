"""Score documents with a log-bilinear language model trained on every token of a corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each document. The network
predicts frequent tokens individually and groups the rest into one rare-token class, whose probability is divided among
its tokens in proportion to their add-one smoothed counts.

The full token counts stay in a distributed table. Only a fixed-size head of the most frequent tokens is broadcast; tail
tokens are joined, and are too rare to become hot keys. The network is warmed up on a sample, then trained independently
on each full partition, and the resulting parameters are averaged (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import build_list_array
from fleetledger.llm.frames import (
    broadcast,
    low_resource_settings,
    sample_rows,
    sample_texts,
    select_texts,
)
from fleetledger.llm.log_bilinear import LogBilinear, Trainer
from fleetledger.llm.text import NON_SPACE, Words, span_hashes, slice_batches
from fleetledger.sources.scratch import materialize

_END_TOKEN = np.uint64(0)
_MIN_COUNT = 5
_SUFFIX_BYTES = 3
_TOKENS_PER_COUNT_BATCH = 4_000_000
_WARM_UP_RATES = (0.02, 0.02, 0.01, 0.003)
_WARM_UP_STEPS_PER_RATE = 100

_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_head bigint, log_counts double, score double, tail array<bigint>"


@dataclass(frozen=True)
class Vocabulary:
    """Hashes and counts of the most frequent tokens, in descending order of count, plus corpus-wide totals.

    The top ``predicted`` tokens are network outputs. The top ``named_contexts`` tokens have their own context ids; all
    other tokens are hashed by suffix into the same number of additional buckets.
    """

    head: pd.Index
    head_counts: np.ndarray
    tokens: int
    types: int
    predicted: int
    named_contexts: int

    @classmethod
    def of(
        cls, counts: DataFrame, outputs: int, contexts: int, head_size: int
    ) -> "Vocabulary":
        """Build a vocabulary by collecting the most frequent tokens and the totals from a token count table."""
        n_tokens, n_types = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        head = (
            counts.orderBy(F.desc("count"), "token")
            .limit(max(head_size, outputs, contexts))
            .toArrow()
        )
        hashes = pd.Index(head["token"].to_numpy())
        head_counts = head["count"].to_numpy()
        n_frequent = int((head_counts >= _MIN_COUNT).sum())
        return cls(
            hashes,
            head_counts,
            n_tokens,
            n_types,
            min(outputs, n_frequent),
            max(min(contexts // 2, n_frequent), 1),
        )

    @property
    def context_count(self) -> int:
        """The number of context ids. The last id marks the start of a document."""
        return 2 * self.named_contexts + 1

    @property
    def rare_weight(self) -> int:
        """The total add-one smoothed count of the rare-token class, including one for the unknown token."""
        return (
            self.tokens
            - int(self.head_counts[: self.predicted].sum())
            + self.types
            - self.predicted
            + 1
        )

    def unigram(self) -> np.ndarray:
        """Return the add-one smoothed unigram probability of each output."""
        return np.append(self.head_counts[: self.predicted] + 1, self.rare_weight) / (
            self.tokens + self.types + 1
        )

    def encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's row index, hash, rank in the head (-1 if absent) and training example."""
        words = Words.of(texts, NON_SPACE)
        hashes = _token_hashes(words)
        ranks = self.head.get_indexer(hashes)
        suffix_hashes = span_hashes(
            words.data, np.maximum(words.starts, words.ends - _SUFFIX_BYTES), words.ends
        )
        buckets = self.named_contexts + np.insert(
            suffix_hashes % self.named_contexts, words.bounds[1:], 0
        ).astype(np.int64)

        start_id = self.context_count - 1
        doc_starts = words.bounds[:-1] + np.arange(len(texts))
        prev1_ids = np.roll(
            np.where((ranks >= 0) & (ranks < self.named_contexts), ranks, buckets), 1
        )
        prev1_ids[doc_starts] = start_id
        prev2_ids = np.roll(prev1_ids, 1)
        prev2_ids[doc_starts] = start_id
        targets = np.where(
            (ranks >= 0) & (ranks < self.predicted), ranks, self.predicted
        )
        row_indices = np.repeat(np.arange(len(texts)), words.counts() + 1)
        return row_indices, hashes, ranks, np.array([prev1_ids, prev2_ids, targets])


@dataclass(frozen=True)
class CorpusModel:
    """A trained model: the full (``token``, ``count``) table, the vocabulary built from it, and the network."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: LogBilinear


def fit_language_model(
    training_df: DataFrame,
    *,
    outputs: int = 8_192,
    contexts: int = 2_048,
    dimensions: int = 16,
    head_size: int = 1 << 18,
    warm_up_documents: int = 10_000,
    warm_up_bytes: int = 6 << 20,
    seed: int = 0,
) -> CorpusModel:
    """Count tokens and train on the full text of every row. Null text is treated as empty; duplicate rows all count.

    ``outputs`` and ``contexts`` limit the network's output and context vocabularies. ``head_size`` limits how many
    counts are broadcast and does not affect results. The warm-up sample, capped by ``warm_up_documents`` and
    ``warm_up_bytes``, only initialises the weights. A model fitted on empty input has an empty vocabulary and assigns
    probability 1 to every text.
    """
    texts = select_texts(training_df)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token bigint, count bigint"
    )
    with low_resource_settings(training_df.sparkSession):
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        vocabulary = Vocabulary.of(counts, outputs, contexts, head_size)
        network = LogBilinear.untrained(
            vocabulary.unigram(), vocabulary.context_count, dimensions, seed
        )
        if vocabulary.tokens:
            sample = sample_texts(
                sample_rows(texts, warm_up_documents), warm_up_documents, warm_up_bytes
            ).toArrow()
            network = _train_and_average(
                texts, vocabulary, _warm_up(sample, vocabulary, network, seed), seed
            )
    return CorpusModel(counts, vocabulary, network)


def score_documents(documents: DataFrame, model: CorpusModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under an add-one
    smoothed unigram model. They are directly comparable because both map all unseen tokens to a single unknown token.
    ``n_known`` counts the tokens seen in training. Null or empty text consists of only the end token. Every row is
    scored regardless of its id.
    """
    vocabulary = model.vocabulary
    broadcast_model = broadcast(
        documents.sparkSession,
        (vocabulary, model.network, model.network.log_normalisers()),
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_with_head(batch, *broadcast_model.value)
            for batch in slice_batches(batches)
        )

    partial_scores = select_texts(documents).mapInArrow(
        score_partition, _PARTIAL_SCORES_SCHEMA
    )
    with low_resource_settings(documents.sparkSession):
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
    tail_stats = (
        partial_scores.select("row", F.explode("tail").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_tail"),
            F.sum(F.log10(F.col("count") + 1)).alias("tail_log_counts"),
        )
    )
    tail_log_counts = F.coalesce("tail_log_counts", F.lit(0.0))
    log_total = math.log10(vocabulary.tokens + vocabulary.types + 1)
    return partial_scores.join(tail_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_head + coalesce(n_tail, 0)").alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + tail_log_counts - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (F.col("score") + tail_log_counts).alias("score"),
    )


def _token_hashes(words: Words) -> np.ndarray:
    return np.insert(words.hashes(), words.bounds[1:], _END_TOKEN).view(np.int64)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_hashes(chunks: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            pa.chunked_array(chunks, pa.int64()).value_counts().flatten(),
            ["token", "count"],
        )

    pending: list[np.ndarray] = []
    for batch in slice_batches(batches):
        pending.append(_token_hashes(Words.of(batch["text"], NON_SPACE)))
        if sum(map(len, pending)) >= _TOKENS_PER_COUNT_BATCH:
            yield count_hashes(pending)
            pending = []
    yield count_hashes(pending)


def _warm_up(
    sample: pa.Table, vocabulary: Vocabulary, network: LogBilinear, seed: int
) -> LogBilinear:
    """Pretrain a shared embedding space on a sample. Models trained from random weights could not be averaged."""
    if not len(sample):
        return network
    examples = np.hstack(
        [
            vocabulary.encode(batch["text"])[-1]
            for batch in slice_batches(sample.to_batches())
        ]
    )
    trainer = Trainer(network, examples.shape[1], seed)
    for rate in _WARM_UP_RATES:
        trainer.learn(
            examples, math.ceil(examples.shape[1] / _WARM_UP_STEPS_PER_RATE), rate
        )
    return trainer.model


def _train_and_average(
    texts: DataFrame, vocabulary: Vocabulary, initial_network: LogBilinear, seed: int
) -> LogBilinear:
    """Train for one epoch on each partition and average the parameters, weighted by token count."""
    broadcast_model = broadcast(texts.sparkSession, (vocabulary, initial_network))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, network = broadcast_model.value
        trainer = Trainer(
            network, vocab.tokens, seed + 1 + TaskContext.get().partitionId()
        )
        n_tokens = 0
        for batch in slice_batches(batches):
            examples = vocab.encode(batch["text"])[-1]
            trainer.learn(examples, batch_tokens=8_192, rate=0.003)
            n_tokens += examples.shape[1]
        if n_tokens:
            weighted = trainer.model.flat() * np.float32(n_tokens / vocab.tokens)
            yield pa.record_batch(
                {
                    "position": np.arange(len(weighted), dtype=np.int32),
                    "value": weighted,
                }
            )

    weighted_params = texts.select("text").mapInArrow(
        train_partition, "position int, value float"
    )
    mean_params = (
        weighted_params.groupBy("position")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("position")
    )
    return initial_network.with_flat(mean_params["value"].to_numpy())


def _score_with_head(
    batch: pa.RecordBatch,
    vocabulary: Vocabulary,
    network: LogBilinear,
    log_normalisers: np.ndarray,
) -> pa.RecordBatch:
    """Score a batch, treating tokens outside the head as unknown, and return those tokens in the ``tail`` column."""
    row_indices, hashes, ranks, examples = vocabulary.encode(batch["text"])
    in_tail = ranks < 0
    log_counts = np.zeros(len(ranks))
    log_counts[~in_tail] = np.log10(vocabulary.head_counts[ranks[~in_tail]] + 1)
    within_class = np.where(
        examples[-1] == vocabulary.predicted,
        log_counts - math.log10(vocabulary.rare_weight),
        0,
    )
    scores = (
        network.log_probabilities(examples, log_normalisers) / math.log(10)
        + within_class
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.bincount(row_indices),
            "n_head": np.bincount(row_indices[~in_tail], minlength=len(batch)),
            "log_counts": np.bincount(row_indices, log_counts),
            "score": np.bincount(row_indices, np.minimum(scores, 0)),
            "tail": build_list_array(
                row_indices[in_tail], pa.array(hashes[in_tail]), len(batch)
            ),
        }
    )
