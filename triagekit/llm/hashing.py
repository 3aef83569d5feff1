"""Vectorised hashing of text inside tasks.

Arrow string columns hold all their texts in one byte buffer.  These helpers
hash words and byte strings of a whole slice of documents with a few numpy
passes over that buffer, instead of a Python step per word.  A substring's hash
is a difference of prefix sums ``sum(code[byte] * BASE**position)`` modulo 2**64,
shifted back to position zero by the inverse power of the odd base.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 19

_CODES = np.random.default_rng(20240607).integers(1, 2**64, size=256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_CODES = _CODES[_LOWER]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: nearby inputs get unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        n = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more offset at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def release_memory() -> None:
    """Return freed memory to the system.  Python workers outlive their tasks, so what one keeps is missing elsewhere."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text at most, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        release_memory()


def filled(batch: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    """Only the rows in which some of these list columns holds a value."""
    sizes = sum(np.diff(batch.column(c).offsets.to_numpy()) for c in columns)
    return batch.filter(pa.array(sizes > 0))


def dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that deals rows to buckets by key, and where each bucket begins in it (one more place at the end)."""
    bucket = ((mix(keys.view(np.uint64)) >> np.uint64(33)).astype(np.int64) * buckets) >> 31
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


class ByteHash:
    """Hashes of any substrings of one byte buffer, from one pass over it."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        up, self._down = _power_table(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER_CODES if fold_case else _CODES)[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``, element by element."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of every substring of ``length`` bytes, in order."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def word_bounds(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without a byte of ``breaks``), and each text's first word number."""
    solid = ~breaks[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = False
    after[filled[1:] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``words``-word shingles of each text, as sorted 64-bit hashes.

    A-Z is folded to lower case.  A text with fewer words has its whole word
    sequence as its one shingle; a text without words has none.  Returns the
    hashes of all texts in a row, and where each text's begin.
    """
    data, offsets = column_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    one = ByteHash(data, fold_case=True).of(starts, ends)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(one)) - first[:-1][owner]
    hashes = np.zeros(len(one), np.uint64)
    for k in range(words):
        inside = place + k < counts[owner]
        nxt = np.zeros(len(one), np.uint64)
        nxt[: max(0, len(one) - k)] = one[k:]
        hashes = np.where(inside, mix(hashes * np.uint64(3) + nxt + np.uint64(k)), hashes)
    whole = (place + words <= counts[owner]) | (place == 0)
    owner, hashes = owner[whole], hashes[whole]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
