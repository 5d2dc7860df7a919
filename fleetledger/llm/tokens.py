"""Batch tokenization with a cache, so each distinct word is encoded only once."""

import os
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetledger.llm.arrays import sizes_to_offsets, concat_ranges
from fleetledger.llm.text import span_hashes, concat_utf8

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_IDS = 8_000_000
_CHUNKS_PER_CALL = 2_000

_PUNCTUATION = b".,;:!?"
_OTHER, _SPACE, _NEWLINE, _SYMBOL, _STOP, _ALPHANUMERIC = range(6)


def _classify_byte(byte: int) -> int:
    if bytes([byte]).isalnum():
        return _ALPHANUMERIC
    if 0x20 < byte < 0x7F:
        return _STOP if byte in _PUNCTUATION else _SYMBOL
    return {ord(" "): _SPACE, ord("\n"): _NEWLINE}.get(byte, _OTHER)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def read_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` file without truncation or padding. Defaults to the byte-level one in ``TOKENIZER_DIR``."""
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class BatchEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges across certain character pairs, such as a letter followed by a space. Texts are
    split into chunks at those boundaries and each chunk's ids are cached. Other tokenizers encode whole texts instead.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Nulls are treated as empty strings."""
        if not self._splits_at_words():
            ids = [
                self.tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
                [len(row_ids) for row_ids in ids]
            )
        if len(self.ids) > _MAX_CACHED_IDS:
            self._forget()
        data, text_offsets = concat_utf8(texts)
        split_points = _find_split_points(data, text_offsets)
        codes, hashes = pd.factorize(
            span_hashes(data, split_points[:-1], split_points[1:])
        )
        chunk_idx = np.empty(len(hashes), np.int64)
        chunk_idx[codes] = np.arange(len(codes))
        order = np.argsort(hashes)
        positions = np.searchsorted(self.chunks, hashes[order])
        is_cache_miss = (
            np.searchsorted(self.chunks, hashes[order], side="right") == positions
        )
        cache_misses = order[is_cache_miss]
        spans = zip(
            split_points[chunk_idx[cache_misses]].tolist(),
            split_points[chunk_idx[cache_misses] + 1].tolist(),
        )
        self._learn(
            positions[is_cache_miss],
            hashes[cache_misses],
            [data[start:end].decode() for start, end in spans],
        )

        cache_idx = np.empty_like(positions)
        cache_idx[order] = positions + sizes_to_offsets(is_cache_miss)[:-1]
        sizes = self.sizes[cache_idx][codes]
        ids = self.ids[concat_ranges(self.starts[cache_idx][codes], sizes)]
        return ids, sizes_to_offsets(sizes)[np.searchsorted(split_points, text_offsets)]

    def _splits_at_words(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                set(token.content.encode()) & set(b" \n" + _PUNCTUATION)
                for token in added_tokens
            )
        )

    def _forget(self) -> None:
        """Reset the cache: sorted chunk hashes (``chunks``) and the ``starts`` and ``sizes`` of their ``ids``."""
        self.chunks = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int32)
        self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(
            0, np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        )

    def _learn(
        self, positions: np.ndarray, hashes: np.ndarray, chunks: list[str]
    ) -> None:
        ids = [self.ids]
        sizes = np.zeros(len(chunks), np.int32)
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.ids.dtype))
            sizes[start : start + len(batch)] = np.bincount(
                encoding.word_ids, minlength=len(batch)
            )
        self.chunks, self.starts, self.sizes, self.ids = (
            np.insert(self.chunks, positions, hashes),
            np.insert(
                self.starts, positions, len(self.ids) + sizes_to_offsets(sizes)[:-1]
            ),
            np.insert(self.sizes, positions, sizes),
            np.concatenate(ids),
        )


def _find_split_points(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where the byte-level regex starts a new word regardless of context."""
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    left, right = byte_classes[:-1], byte_classes[1:]
    visible = byte_classes >= _SYMBOL
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = visible[:-1] & ((right == _SPACE) | (right == _NEWLINE)) | (
        left == _ALPHANUMERIC
    ) & (right == _STOP)
    is_split[:-2] |= (left == _SPACE) & (right == _ALPHANUMERIC)
    is_split[2:-1] |= visible[:-2] & (byte_classes[1:-1] == _NEWLINE) & visible[2:]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
