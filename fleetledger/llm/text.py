"""Vectorised word splitting and hashing over the UTF-8 bytes of an Arrow batch.

Words, n-grams and shingles are identified by 64-bit hashes throughout the package.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetledger.llm.arrays import sizes_to_offsets, concat_ranges

# Alphabets: lookup tables that flag which bytes are part of a word.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

_SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = _SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``column`` to bound task memory."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // slice_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def concat_utf8(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the bytes and offsets. Nulls count as empty."""
    parts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    return terminator.join([*parts, b""]), sizes_to_offsets(
        [len(part) + len(terminator) for part in parts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[start] & _LOW_BYTES[np.minimum(end - start, 8)])

    lengths = ends - starts
    hashes = hash_blocks(starts, ends) + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    block_idx = concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail = hash_blocks(
        np.repeat(starts[long_spans], tail_counts) + 8 * block_idx,
        np.repeat(ends[long_spans], tail_counts),
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail + block_idx.astype(np.uint64)), sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes


def ngram_hashes(
    hashes: np.ndarray, size: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the n-grams of ``size`` words that begin at ``starts``, or all n-grams if ``starts`` is omitted."""
    count = max(len(hashes) - size + 1, 0) if starts is None else len(starts)
    combined = np.zeros(count, np.uint64)
    for offset in range(size):
        combined *= _GOLDEN_GAMMA
        combined += (
            hashes[offset : offset + count]
            if starts is None
            else hashes[starts + offset]
        )
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, with A-Z lower-cased. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes) -> "Words":
        """Split texts into words, defined as maximal runs of bytes in ``alphabet``. Null texts have no words."""
        data, offsets = concat_utf8(texts, terminator=b" ")
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(alphabet), bool), prepend=False)
        )
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return cls(data.lower(), starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)
