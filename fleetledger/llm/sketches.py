"""Task-local operations on shingle sets and bottom-k sketches (Broder, 1997; Cohen and Kaplan, 2007).

A *cell* is the part of an inverted list assigned to one task. It holds either two tiles, ``low`` and ``high``, whose
documents are compared across tiles, or a single tile whose documents are compared with each other.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from fleetledger.llm.arrays import (
    distinct,
    flatten_lists,
    sizes_to_offsets,
    concat_ranges,
)
from fleetledger.llm.graph import union_trees
from fleetledger.llm.text import NON_SPACE, Words, ngram_hashes, slice_batches

_MISSING_VALUE = np.iinfo(np.int64).max
_PAIRS_PER_BATCH = 2_048
_VALUES_PER_BATCH = 1_024
_OWNER_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets (n-grams of ``shingle_words`` words)
    is at least ``threshold``. A sketch holds the ``sketch_size`` smallest hashes of a set. ``miss_rate`` bounds the
    false negative probability for a pair exactly at the threshold; it falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie above 0 and not above 1"
            )
        if self.least_agreement() < 1:
            raise ValueError(
                "the sketch is too small to reach this miss rate at this threshold"
            )

    def least_agreement(self) -> int:
        """Return how many union-sketch hashes a pair must share, keeping false negatives within ``miss_rate``."""
        n, p = self.sketch_size, self.threshold
        binomial_pmf = (
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` is at least the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted shingle hashes. Texts shorter than a shingle get one; wordless texts get none."""
        words = Words.of(texts, NON_SPACE)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.shingle_words).view(np.int64)

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start >= self.shingle_words:
                return distinct(shingles[start : end - self.shingle_words + 1])
            return ngram_hashes(hashes[start:end], max(end - start, 1)).view(np.int64)

        return [
            build_shingle_set(start, end)
            for start, end in pairwise(words.bounds.tolist())
        ]


def sketch_texts(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its shingle count, its sketch and a digest that identifies equal shingle sets."""
    for batch in slice_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        yield _with_sketches(similarity, batch, shingle_sets).append_column(
            "digest", digests
        )


def shingle_texts(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its shingle count, its sketch and the full shingle set."""
    for batch in slice_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        packed = pa.array(
            [shingles.tobytes() for shingles in shingle_sets], pa.binary()
        )
        yield _with_sketches(similarity, batch, shingle_sets).append_column(
            "shingles", packed
        )


def shingle_owners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch slice, yield each ``shingle``, its document frequency (``holders``) and one matching ``doc_id``."""
    for batch in slice_batches(batches, _OWNER_SLICE_BYTES, column="shingles"):
        shingle_sets = [
            np.frombuffer(packed, np.int64) for packed in batch["shingles"].to_pylist()
        ]
        shingles, first_idx, doc_counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(),
            [len(shingle_set) for shingle_set in shingle_sets],
        )[first_idx]
        yield pa.record_batch(
            {"shingle": shingles, "holders": doc_counts, "doc_id": doc_ids}
        )


def _with_sketches(
    similarity: SimilarityConfig, batch: pa.RecordBatch, sets: list[np.ndarray]
) -> pa.RecordBatch:
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = sizes_to_offsets(np.minimum(sizes, similarity.sketch_size)).astype(
        np.int32
    )
    sketch_values = np.concatenate(
        [shingles[: similarity.sketch_size] for shingles in sets]
    )
    with_counts = batch.drop_columns("text").append_column(
        "n_shingles", pa.array(sizes)
    )
    return with_counts.append_column(
        "sketch", pa.ListArray.from_arrays(offsets, sketch_values)
    )


def screen_cell(similarity: SimilarityConfig, tiles: pa.Table) -> pa.Table:
    """Explode the ``members`` of a cell's tiles and keep those whose sketches put them in a candidate pair."""
    members = tiles["members"].combine_chunks()
    keys = tiles.drop_columns("members").take(members.value_parent_indices())
    exploded = members.flatten()
    cell = pa.table(
        [*keys.columns, *exploded.flatten()], [*keys.column_names, *exploded.type.names]
    )
    return cell.take(distinct(np.concatenate(_find_candidate_pairs(similarity, cell))))


def link_cell(similarity: SimilarityConfig, cell: pa.Table) -> pa.Table:
    """Return a spanning forest of a cell's near-duplicate links, each verified against the full shingle sets.

    Pairs that are already connected are skipped, so a tile of near duplicates costs about one comparison per document.
    """
    left, right = _find_candidate_pairs(similarity, cell)
    component_ids, component_idx = np.unique(
        cell["component_id"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    if len(left):
        sizes = cell["n_shingles"].to_numpy()
        offsets = sizes_to_offsets(sizes)
        encoded = pa.array(
            np.frombuffer(b"".join(cell["shingles"].to_pylist()), np.int64)
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        in_doc = np.zeros(len(encoded.dictionary), bool)
        docs, pair_starts = np.unique(left, return_index=True)
        for doc, candidates in zip(docs, np.split(right, pair_starts[1:])):
            candidates = candidates[
                roots[component_idx[candidates]] != roots[component_idx[doc]]
            ]
            doc_codes = codes[offsets[doc] : offsets[doc + 1]]
            in_doc[doc_codes] = True
            is_shared = in_doc[
                codes[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_doc[doc_codes] = False
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            linked = component_idx[
                candidates[
                    similarity.reached(
                        overlap, sizes[doc] + sizes[candidates] - overlap
                    )
                ]
            ]
            union_trees(roots, np.full_like(linked, component_idx[doc]), linked)
    is_merged = roots != np.arange(len(component_ids))
    return pa.table(
        {"a": component_ids[is_merged], "b": component_ids[roots[is_merged]]}
    )


def _find_candidate_pairs(
    similarity: SimilarityConfig, cell: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of unconnected pairs that pass the union-sketch estimate, sorted by left index.

    Pairs that also share an ``earlier`` inverted list are skipped because they are handled there.
    """
    tiles, components, sizes = (
        cell[name].to_numpy() for name in ("tile", "component_id", "n_shingles")
    )
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    left = np.flatnonzero(tiles == low)
    right = np.flatnonzero(tiles == high)
    pair_mask = components[left, None] != components[right]
    if low == high:
        pair_mask &= left[:, None] < right
    pair_mask &= _count_overlaps(*flatten_lists(cell["earlier"]), left, right) == 0
    if not pair_mask.any():
        return left[:0], right[:0]

    values, offsets = flatten_lists(cell["sketch"])
    overlaps = _count_overlaps(values, offsets, left, right)
    min_matches = similarity.least_agreement()
    sketches = np.full((len(cell), similarity.sketch_size), _MISSING_VALUE)
    sketches[np.arange(similarity.sketch_size) < np.diff(offsets)[:, None]] = values

    def filter_pairs(pairs: np.ndarray) -> np.ndarray:
        a = left[pairs // len(right)]
        b = right[pairs % len(right)]
        overlap = overlaps.ravel()[pairs].astype(np.int64)
        smaller = np.minimum(sizes[a], sizes[b])
        larger = np.maximum(sizes[a], sizes[b])
        mask = similarity.reached(smaller, larger) & (
            (overlap >= min_matches) | similarity.reached(overlap, larger)
        )
        a, b = a[mask], b[mask]
        matches, union_sizes = union_sketch_counts(sketches[a], sketches[b])
        return np.array([a, b], np.int32)[
            :, (matches >= min_matches) | similarity.reached(matches, union_sizes)
        ]

    pairs = np.flatnonzero(pair_mask)
    return tuple(
        np.hstack(
            [
                filter_pairs(part)
                for part in np.array_split(pairs, len(pairs) // _PAIRS_PER_BATCH + 1)
            ]
        )
    )


def union_sketch_counts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of sketches, return the number of union-sketch values found in both and the union-sketch size."""
    merged = np.sort(np.hstack((a, b)), axis=1)
    is_valid = merged != _MISSING_VALUE
    is_duplicate = np.zeros_like(is_valid)
    is_duplicate[:, 1:] = is_valid[:, 1:] & (merged[:, 1:] == merged[:, :-1])
    rank = np.cumsum(is_valid & ~is_duplicate, axis=1)
    return (is_duplicate & (rank <= a.shape[1])).sum(axis=1), np.minimum(
        rank[:, -1], a.shape[1]
    )


def _count_overlaps(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the values shared by each pair of left and right rows by multiplying binary indicator matrices."""
    row_count = len(offsets) - 1
    order = np.argsort(values)
    values = values[order]
    rows = np.repeat(np.arange(row_count), np.diff(offsets))[order]
    shared_values = distinct(values[1:][values[1:] == values[:-1]])
    overlaps = np.zeros((len(left), len(right)), np.float32)
    for batch_start in range(0, len(shared_values), _VALUES_PER_BATCH):
        batch = shared_values[batch_start : batch_start + _VALUES_PER_BATCH]
        starts = np.searchsorted(values, batch)
        lengths = np.searchsorted(values, batch, side="right") - starts
        indicator = np.zeros((row_count, len(batch)), np.float32)
        indicator[
            rows[concat_ranges(starts, lengths)],
            np.repeat(np.arange(len(batch)), lengths),
        ] = 1
        overlaps += indicator[left] @ indicator[right].T
    return overlaps
