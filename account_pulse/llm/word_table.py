"""A cache of word encodings, local to each Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# An index entry is a word's hash with the low bits replaced by the word's position in the buffer.
_ENTRY_INDEX_MASK = np.uint64(2**24 - 1)


class _BinaryBuffer:
    """An append-only buffer of binary values that supports zero-copy reads from Arrow."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(4)

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: list[bytes]) -> None:
        self._offsets += (
            (len(self._data) + np.cumsum([*map(len, values)]))
            .astype(np.int32)
            .tobytes()
        )
        self._data += b"".join(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class WordEncodingCache:
    """Caches ``encode`` results by word in a quarter of the memory of a dict. Cleared once it exceeds ``max_bytes``.

    Words are looked up by hash in a sorted index and then compared in full, so a collision only costs time.
    """

    def __init__(self, encode: Callable[[bytes], bytes], max_bytes: int) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words, self._results, self._index = (
            _BinaryBuffer(),
            _BinaryBuffer(),
            np.zeros(0, np.uint64),
        )

    def results(self, distinct_words: pa.Array) -> pa.Array:
        """Return the encoding of each word, computing and storing it on a cache miss."""
        if (
            self._words.nbytes + self._results.nbytes + self._index.nbytes
            > self._max_bytes
        ):
            self._forget()
        words = distinct_words.to_numpy(zero_copy_only=False)
        hashes = (
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
            & ~_ENTRY_INDEX_MASK
        )
        indices = np.zeros(len(words), np.uint64)
        is_miss = np.ones(len(words), bool)
        if len(self._index):
            # Look up the hashes in sorted order for better memory locality.
            order = np.argsort(hashes)
            indices[order] = (
                self._index.take(
                    np.searchsorted(self._index, hashes[order]), mode="clip"
                )
                & _ENTRY_INDEX_MASK
            )
            is_miss = pc.not_equal(self._words.take(indices), distinct_words).to_numpy(
                zero_copy_only=False
            )

        new_words = words[is_miss].tolist()
        encodings = [*map(self._encode, new_words)]
        indices[is_miss] = len(self._words) + np.arange(len(new_words))
        entries = np.sort(hashes[is_miss] | indices[is_miss] & _ENTRY_INDEX_MASK)
        self._words.extend(new_words)
        self._results.extend(encodings)
        self._index = np.insert(
            self._index, np.searchsorted(self._index, entries), entries
        )
        return self._results.take(indices)
