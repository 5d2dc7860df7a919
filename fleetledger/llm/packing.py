"""Pack documents into training sequences with sum-of-squares online bin packing (Csirik et al., 2006).

A histogram tracks the number of open sequences at each fill level. Each document is placed at the level that minimises
the sum of squared counts. This keeps many different gap sizes available, so later documents tend to fit exactly.

Each input partition is packed independently in a single pass, without a shuffle. Pieces are emitted as soon as they are
placed, so a task only holds the tokens of its current batch in memory.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import sizes_to_offsets
from fleetledger.llm.frames import broadcast, select_texts
from fleetledger.llm.text import slice_batches
from fleetledger.llm.tokens import BatchEncoder, read_tokenizer

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_SLICE_BYTES = 1 << 20
_ID_BYTES = 4


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.01,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` for each piece.

    Each document is encoded as its token ids followed by ``end_id``, and every token belongs to exactly one piece.
    ``start`` is the piece's position in its document and ``offset`` is its position in its sequence. Sequences are
    filled contiguously from 0 to at most ``capacity``. ``ids`` holds little-endian uint32 values. Sequence ids are
    unique but not consecutive.

    A document is split only if it exceeds ``capacity``, or if opening another sequence would leave more than the
    fraction ``max_padding`` of the partition's space empty. With ``max_padding=1``, documents that fit are never split.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    encoder = broadcast(
        documents.sparkSession, BatchEncoder(read_tokenizer(tokenizer_file))
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity, max_padding)
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            yield _pack_batch(
                batch,
                np.insert(ids.astype("<u4"), offsets[1:], end_id),
                np.diff(offsets) + 1,
                packer,
            )

    return select_texts(
        documents, F.spark_partition_id().alias("partition")
    ).mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, the pieces' ``doc_ids`` and ``offsets``, and padded ``ids`` per sequence.

    A sequence is padded to ``capacity`` unless its length is a power of two, which kernels accept without padding.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    pad_bytes = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length)
    )
    token_bytes = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.concat(token_bytes, pad_bytes).alias("ids"),
        )
    )


class SumOfSquaresPacker:
    """Online bin packer that tracks one partition's open sequences by fill level."""

    def __init__(self, capacity: int, max_padding: float) -> None:
        self.capacity = capacity
        self.max_padding = max_padding
        self.counts = np.zeros(capacity + 1, np.int32)
        self.waiting: dict[int, list[int]] = defaultdict(list)
        self.sequences = 0
        self.tokens = 0

    def add(self, n_tokens: int) -> Iterator[tuple[int, int, int, int]]:
        """Pack a document and yield ``(start, length, sequence_id, offset)`` for each of its pieces."""
        start = 0
        while start < n_tokens:
            length = min(n_tokens - start, self.capacity)
            level = self.best_level(length)
            if level == 0 and length < self.capacity and self._too_sparse():
                level = int(np.argmax(self.counts > 0))
                length = min(length, self.capacity - level)
            yield start, length, self._put(level, length), level
            start += length

    def best_level(self, length: int) -> int:
        """Return the fill level that minimises the sum of squares (0 for a new sequence). Ties go to the highest level.

        Removing a sequence from a level with count ``n`` changes the sum by ``1 - 2n``; adding one to a level with count
        ``m`` changes it by ``2m + 1``. Empty and full sequences are not counted.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        deltas = np.where(source_counts > 0, 1 - 2 * source_counts, 1 << 30)
        deltas[0] = 0
        deltas[:-1] += 2 * self.counts[length:-1] + 1
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def _too_sparse(self) -> bool:
        return self.tokens < (1 - self.max_padding) * self.sequences * self.capacity

    def _put(self, level: int, length: int) -> int:
        if level:
            sequence_id = self.waiting[level].pop()
            self.counts[level] -= 1
        else:
            sequence_id = self.sequences
            self.sequences += 1
        if level + length < self.capacity:
            self.waiting[level + length].append(sequence_id)
            self.counts[level + length] += 1
        self.tokens += length
        return sequence_id


def _pack_batch(
    batch: pa.RecordBatch,
    ids: np.ndarray,
    doc_sizes: np.ndarray,
    packer: SumOfSquaresPacker,
) -> pa.RecordBatch:
    placements = [
        (row_index, *piece)
        for row_index, size in enumerate(doc_sizes.tolist())
        for piece in packer.add(size)
    ]
    row_indices, starts, lengths, sequence_ids, offsets = np.array(placements).T
    buffers = [
        None,
        pa.py_buffer(_ID_BYTES * sizes_to_offsets(lengths)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_sizes[row_indices],
            "sequence_id": batch["partition"][0].as_py() << 32 | sequence_ids,
            "offset": offsets,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(row_indices), buffers
            ).cast(pa.binary()),
        }
    )
