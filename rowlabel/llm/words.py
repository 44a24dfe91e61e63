"""Words of whole text columns as numpy arrays.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; it is taken as it stands. Words are found
in the Arrow buffer of a text column and named by 64-bit hashes, so Python
never loops over single words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
HASH_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARKS = _SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, HASH_BYTES + 1)
        _powers[:] = [np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, b, np.uint64))))
                      for b in (np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64)))]
    return _powers


class Words(NamedTuple):
    """Words of the texts of one column slice.

    ``data`` holds the bytes, ``start`` and ``end`` each word's place in it,
    ``hash`` its 64-bit name; the words of text i are ``first[i]:first[i + 1]``.
    """
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def starts_run(self, n: int) -> np.ndarray:
        """True for words that start n consecutive words of one text."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hash))
        return left >= n


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + HASH_BYTES, "right")))
        low, high = int(start[i]), int(end[j - 1])
        power, inverse = _powers_to(high - low)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE[data[low:high]] * power[:high - low], out=total[1:])
        out[i:j] = (total[end[i:j] - low] - total[start[i:j] - low]) * inverse[start[i:j] - low]
        i = j
    return mix(out)


def words_of(texts: pa.Array, lower: bool = False, marks: bool = False) -> Words:
    """The words of a string or binary array; a null text has none.

    With ``lower``, the letters A to Z are lower-cased first. With ``marks``,
    ASCII characters other than letters and digits separate words too.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[at[0]:at[-1]] if held is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        data = _LOWER[data]
    gap = (_MARKS if marks else _SPACE)[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    before, after = np.concatenate(([True], gap[:-1])), np.concatenate((gap[1:], [True]))
    inner = at[(at > 0) & (at < len(data))]
    before[inner] = True
    after[inner - 1] = True
    start, end = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    return Words(data, start, end, _hashes(data, start, end), np.searchsorted(start, at))


def release_memory() -> None:
    """Give memory that earlier tasks freed back to the system.

    Spark keeps its Python workers, and their allocators keep what large texts needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batches, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces with at most ``most`` text bytes each; a
    single text that is longer makes a piece of its own."""
    release_memory()
    for batch in batches:
        sizes = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        at = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def run_hashes(words: np.ndarray, n: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of every run of n neighbouring values; the i-th starts at value i.

    Runs are joined from halves of doubling length. The result is as long as
    the input; its last n - 1 entries are zero.
    """
    out = np.zeros(len(words), np.uint64)
    m = len(words) - n + 1
    if m <= 0:
        return out
    total, length, block, size = np.zeros(len(words) + 1, np.uint64), 0, words, 1
    while n:
        power = np.uint64(pow(base, size, 1 << 64))
        if n & 1:
            keep = len(words) - length - size + 1
            total, length = total[:keep] * power + block[length:length + keep], length + size
        n >>= 1
        if n:
            block = block[:-size] * power + block[size:]
            size *= 2
    out[:m] = mix(total[:m])
    return out


def run_minima(values: np.ndarray, n: int) -> np.ndarray:
    """Least of every n neighbouring values; as many as there are such runs."""
    if len(values) < n:
        return values[:0]
    size = 1
    while size * 2 <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (n - size)], values[n - size:]) if n > size else values
