"""Words, n-grams and their hashes for whole Arrow text columns.

Texts are read as UTF-8 bytes straight from Arrow buffers, in slices that
fit the processor's cache; no text is cut.  A span's hash comes from prefix
sums of ``value[byte] * BASE ** position`` (modulo 2**64), so the hash of any
span costs two lookups, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_random = np.random.default_rng(20240607)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same values, with A-Z read as a-z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
#: Every byte, with A-Z read as a-z.
LOWER_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES[65:91] += 32
ORDER_VALUES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive): their bytes, one after another,
    and where each row's bytes start (with the end of the last)."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Byte spans of all words of a slice; row r has words ``rows[r]`` to
    ``rows[r + 1]`` (exclusive)."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; a null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, at.astype(np.int64)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column in runs of whole rows of about ``size`` bytes; a longer text
    is a slice of its own."""
    raw, at = text_bytes(column)
    first, n = 0, len(at) - 1
    while first < n:
        last = min(n, max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1))
        yield Slice(first, last, raw[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def find_words(part: Slice, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes``; a run never crosses two rows."""
    inside = word_bytes[part.data]
    n = len(inside)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(part.starts), np.int64))
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    filled = part.starts[:-1][part.starts[1:] > part.starts[:-1]]
    before[filled] = False
    after[filled[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, part.starts))


def spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first, first + 1, ...`` for each of ``firsts``, ``counts`` of them."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(firsts - before, counts)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """Hashes of byte spans; the tables of powers grow with the longest slice."""

    def __init__(self, values: np.ndarray = BYTE_VALUES):
        self.values = values
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        size = max(n + 1, SLICE_BYTES + 1, 2 * len(self.power))
        for name, base in (("power", BASE), ("inverse", BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums of a slice; ``spans`` reads hashes from them."""
        if len(data) >= len(self.power):
            self._grow(len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        terms = self.values[data]
        terms *= self.power[:len(data)]
        np.cumsum(terms, out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = sums[ends] - sums[starts]
        out *= self.inverse[starts]
        return mix(out)

    def windows(self, sums: np.ndarray, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes that start at each position."""
        out = sums[size:] - sums[:-size]
        out *= self.inverse[:len(out)]
        return mix(out)


def word_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``size`` consecutive words from each word on.  The last
    ``size - 1`` places of a row run into the next row: callers leave them out."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out += hashes[k:k + len(out)] * ORDER_VALUES[k]
    return mix(out)


def sequence_hash(hashes: np.ndarray) -> np.uint64:
    """The hash of one short sequence of words; differs from every n-gram of
    another length."""
    terms = hashes * ORDER_VALUES[:len(hashes)]
    return mix(np.array([terms.sum(dtype=np.uint64)], np.uint64))[0]
