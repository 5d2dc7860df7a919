"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing keeps the minimum of every ``w`` consecutive k-gram hashes as a fingerprint. Two texts that share
``k + w - 1`` consecutive words (the guarantee threshold) also share a fingerprint, so no passage of that length is
missed. Each fingerprint that a document shares with the benchmark is expanded to the surrounding windows, and the
windows that occur in the benchmark are merged into spans.

A benchmark within the size limit is broadcast, which avoids shuffling the corpus. A larger one is sharded and matched
by a distributed join on fingerprints. Each text is then shuffled only to the shards that it matches, so the corpus is
scanned twice regardless of the number of shards.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetledger.llm.arrays import (
    distinct,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from fleetledger.llm.frames import broadcast, select_texts, exclude_ids
from fleetledger.llm.text import ALPHANUMERIC, Words, ngram_hashes, slice_batches
from fleetledger.operators.skew import lookup
from fleetledger.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
    }
)


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    contaminated_percent: float = 5,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if it is shorter.
    ``spans`` are the maximal ranges of a document's words covered by matching windows, as end-exclusive word offsets,
    and ``n_hit`` is their total length. ``item_ids`` are the ids of the matching items, cast to string and sorted. A
    document is contaminated if it has a match and ``n_hit`` is at least ``contaminated_percent`` percent of its words.

    Null text is treated as empty in both inputs. Benchmark items are deduplicated; those with a null id contribute to
    ``spans`` but not to ``item_ids``. Documents with a null id are dropped, and rows that share an id are merged.
    ``shard_bytes`` sets how much benchmark text is broadcast or held by one task, and does not affect the result.
    """
    texts = select_texts(documents).where("doc_id IS NOT NULL")
    string_cols = (
        F.make_valid_utf8(F.col(name).cast("string")).alias(name)
        for name in ("item_id", "text")
    )
    items = benchmark.select(*string_cols).where("text != ''").distinct()
    item_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))).first()[0]
        or 0
    )
    if item_bytes <= shard_bytes:
        matches = _match_by_broadcast(texts, items, window_words)
    else:
        shard = F.pmod(
            F.xxhash64("item_id", "text"), math.ceil(item_bytes / shard_bytes)
        )
        matches = _match_by_join(
            texts,
            materialize(items.withColumn("shard", shard)),
            window_words,
            shard_bytes,
        )
    matched_word_count = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return (
        matches.groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            _merge_spans(F.sort_array(F.flatten(F.collect_set("spans")))).alias(
                "spans"
            ),
            F.sort_array(
                F.array_compact(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
            ).alias("item_ids"),
        )
        .withColumn("n_hit", matched_word_count)
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {contaminated_percent} * n_words"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents that :func:`benchmark_overlap` flags as contaminated, preserving all columns."""
    return exclude_ids(
        documents,
        benchmark_overlap(documents, benchmark, **options).where("contaminated"),
    )


def _merge_spans(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = F.struct(
            last["start"].alias("start"),
            F.greatest(last["end"], span["end"]).alias("end"),
        )
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return F.when(span["start"] <= last["end"], extended).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(sorted_spans, F.array().cast(_SPANS_TYPE), add_span)


def _match_by_broadcast(
    texts: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    index = broadcast(
        texts.sparkSession, _BenchmarkIndex.of(items.toArrow(), window_words)
    )

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(index.value.match, slice_batches(batches))

    return texts.mapInArrow(match_batches, from_arrow_schema(_MATCHES_SCHEMA))


def _match_by_join(
    texts: DataFrame, items: DataFrame, window_words: int, tile_bytes: int
) -> DataFrame:
    """Join on fingerprints, then verify the candidates in groups of one benchmark ``shard`` and one tile of texts."""
    shard_fps = materialize(_shard_fingerprints(items, window_words))
    # Safe to collect: the only possible values are the window length and the powers of two below it.
    guarantees = [
        row.guarantee for row in shard_fps.select("guarantee").distinct().collect()
    ]
    text_fps = materialize(_text_fingerprints(texts, guarantees))
    postings = shard_fps.groupBy("fingerprint").agg(
        F.collect_set("shard").alias("shards")
    )
    hits = materialize(
        lookup(
            text_fps.selectExpr(
                "doc_id", "bytes", "explode(fingerprints) AS fingerprint"
            ),
            postings,
            "fingerprint",
        )
        .select("doc_id", "bytes", F.explode("shards").alias("shard"))
        .distinct()
    )
    tile_counts = materialize(
        hits.groupBy("shard").agg(F.ceil(F.sum("bytes") / tile_bytes).alias("tiles"))
    )
    tiled = lookup(hits, tile_counts, "shard").select(
        "doc_id", "shard", F.pmod(F.xxhash64("doc_id"), "tiles").alias("tile")
    )
    replicas = items.join(tile_counts, "shard").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )

    def match_tile(tile: pa.Table, shard: pa.Table) -> pa.Table:
        index = _BenchmarkIndex.of(shard, window_words)
        return pa.Table.from_batches(
            map(index.match, slice_batches(tile.to_batches())), _MATCHES_SCHEMA
        )

    cogrouped = (
        texts.join(tiled, "doc_id")
        .groupBy("shard", "tile")
        .cogroup(replicas.groupBy("shard", "tile"))
    )
    empty_matches = text_fps.selectExpr(
        "doc_id", "n_words", "array() AS spans", "array() AS item_ids"
    )
    return cogrouped.applyInArrow(match_tile, from_arrow_schema(_MATCHES_SCHEMA)).union(
        empty_matches
    )


def _shard_fingerprints(items: DataFrame, window_words: int) -> DataFrame:
    def list_fingerprints(shard: pa.Table) -> pa.Table:
        indexes = _BenchmarkIndex.of(shard, window_words).fingerprints
        values = pa.array(
            [index.values.to_numpy().view(np.int64) for index in indexes],
            pa.list_(pa.int64()),
        )
        guarantees = pa.array([index.guarantee for index in indexes], pa.int64())
        return pa.table(
            {
                "shard": shard["shard"][: len(indexes)],
                "guarantee": guarantees,
                "fingerprints": values,
            }
        )

    return (
        items.groupBy("shard")
        .applyInArrow(
            list_fingerprints,
            "shard bigint, guarantee bigint, fingerprints array<bigint>",
        )
        .select("shard", "guarantee", F.explode("fingerprints").alias("fingerprint"))
    )


def _text_fingerprints(texts: DataFrame, guarantees: list[int]) -> DataFrame:
    def fingerprint_text(hashes: np.ndarray) -> np.ndarray:
        return distinct(
            np.concatenate(
                [hashes[:0], *(winnow(hashes, length) for length in guarantees)]
            )
        ).view(np.int64)

    def winnow_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"], ALPHANUMERIC)
            values = pa.array(
                map(fingerprint_text, np.split(words.hashes(), words.bounds[1:-1])),
                pa.list_(pa.int64()),
            )
            with_word_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts())
            )
            yield with_word_counts.append_column("fingerprints", values)

    with_sizes = texts.withColumn("bytes", F.octet_length("text"))
    return with_sizes.mapInArrow(
        winnow_texts,
        "doc_id bigint, bytes int, n_words bigint, fingerprints array<bigint>",
    )


def winnow(hashes: np.ndarray, guarantee: int) -> np.ndarray:
    """Return the fingerprint (minimum k-gram hash) of each sliding window of ``guarantee`` words."""
    ngram_size = guarantee // 2 + 1
    ngrams = ngram_hashes(hashes, ngram_size)
    window_count = max(len(hashes) - guarantee + 1, 0)
    fingerprints = ngrams[:window_count].copy()
    for offset in range(1, guarantee - ngram_size + 1):
        np.minimum(
            fingerprints, ngrams[offset : offset + window_count], out=fingerprints
        )
    return fingerprints


@dataclass(frozen=True)
class _FingerprintIndex:
    """Index of the leading fingerprints of the benchmark windows that share a guarantee threshold."""

    guarantee: int
    window_lengths: list[int]
    values: pd.Index

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the word offsets where a window may start. Consecutive equal fingerprints share one lookup."""
        fingerprints = winnow(hashes, self.guarantee)
        run_starts = np.flatnonzero(np.diff(fingerprints, prepend=~fingerprints[:1]))
        is_match = self.values.get_indexer(fingerprints[run_starts]) >= 0
        return concat_ranges(
            run_starts[is_match],
            np.diff(run_starts, append=len(fingerprints))[is_match],
        )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Inverted index of a shard's distinct windows, along with their fingerprints.

    Window ``i`` occurs in the items ``owners[bounds[i]:bounds[i + 1]]``.
    """

    fingerprints: list[_FingerprintIndex]
    windows: pd.Index
    bounds: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_BenchmarkIndex":
        """Build the index. Short items' guarantees are rounded down to a power of two to limit winnowing passes."""
        words = Words.of(items["text"], ALPHANUMERIC)
        hashes, counts = words.hashes(), words.counts()
        window_counts = np.where(
            counts > 0, np.maximum(counts - window_words + 1, 1), 0
        )
        owners = np.repeat(np.arange(len(items)), window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        lengths = np.minimum(counts, window_words)[owners]
        guarantees = np.where(
            lengths == window_words, lengths, 2 ** np.log2(lengths).astype(int)
        )

        fingerprints = []
        window_hashes = np.zeros(len(starts), np.uint64)
        for guarantee in distinct(guarantees).tolist():
            mask = guarantees == guarantee
            values = pd.Index(distinct(winnow(hashes, guarantee)[starts[mask]]))
            fingerprints.append(
                _FingerprintIndex(guarantee, distinct(lengths[mask]).tolist(), values)
            )
        for length in distinct(lengths).tolist():
            window_hashes[lengths == length] = ngram_hashes(
                hashes, length, starts[lengths == length]
            )
        unique_hashes, hash_counts = np.unique(window_hashes, return_counts=True)
        owners = owners[np.argsort(window_hashes)].astype(np.int32)
        return cls(
            fingerprints,
            pd.Index(unique_hashes),
            sizes_to_offsets(hash_counts),
            owners,
            items["item_id"].combine_chunks(),
        )

    def match(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the matching spans and benchmark item ids for each document in a batch."""
        words = Words.of(batch["text"], ALPHANUMERIC)
        matches = np.hstack([np.zeros((4, 0), np.int64), *self._occurrences(words)])
        rows, starts, ends, window_indices = matches[:, np.argsort(matches[1])]

        running_max_end = np.maximum.accumulate(ends)
        span_starts = np.flatnonzero(
            (starts > np.roll(running_max_end, 1)) | (np.diff(rows, prepend=-1) > 0)
        )
        doc_offsets = words.bounds[rows[span_starts]]
        spans = [
            starts[span_starts] - doc_offsets,
            np.maximum.reduceat(ends, span_starts) - doc_offsets,
        ]

        pairs = distinct(rows << 32 | window_indices)
        start = self.bounds[pairs & 0xFFFFFFFF]
        end = self.bounds[(pairs & 0xFFFFFFFF) + 1]
        doc_items = distinct(
            np.repeat(pairs >> 32, end - start) << 32
            | self.owners[concat_ranges(start, end - start)]
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "spans": build_list_array(
                    rows[span_starts],
                    pa.StructArray.from_arrays(spans, ["start", "end"]),
                    len(batch),
                ),
                "item_ids": build_list_array(
                    doc_items >> 32,
                    self.item_ids.take(doc_items & 0xFFFFFFFF),
                    len(batch),
                ),
            }
        )

    def _occurrences(self, words: Words) -> Iterator[np.ndarray]:
        """Expand fingerprint hits to full windows and yield the row, start, end and window index of each match."""
        hashes = words.hashes()
        for fingerprint_index in self.fingerprints:
            hits = fingerprint_index.hits(hashes)
            hit_rows = np.searchsorted(words.bounds, hits, side="right") - 1
            for length in fingerprint_index.window_lengths:
                in_bounds = hits + length <= words.bounds[hit_rows + 1]
                rows = hit_rows[in_bounds]
                starts = hits[in_bounds]
                window_indices = self.windows.get_indexer(
                    ngram_hashes(hashes, length, starts)
                )
                yield np.array([rows, starts, starts + length, window_indices])[
                    :, window_indices >= 0
                ]
