"""Vectorised reading of words from Arrow text columns.

Words are found and hashed on whole byte buffers with numpy, a few million bytes at a time,
so that a task's memory depends on the longest text and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_ODD = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end only at white space.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False

#: Bytes of words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


#: A random number for every byte, and the same without ASCII case.
EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
CASELESS_VALUES = EXACT_VALUES[LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse, kept for the next call."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_ODD, _ODD_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class RangeHashes:
    """Hashes of any ranges of a byte array, each found in constant time."""

    def __init__(self, data: np.ndarray, values: np.ndarray):
        """`values` has a number for each of the 256 bytes."""
        power, self._inverse = _power_tables(len(data) + 1)
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[: len(data)], out=self._total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[start]) * self._inverse[start] + (end - start).astype(np.uint64))


@dataclass
class TextSlice:
    """Bytes of consecutive texts; text i of the slice is data[starts[i]:ends[i]], and is row
    `first + i` of the batch. A null text is empty."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


@dataclass
class Words:
    """Words of a slice in reading order: byte range, owning text and hash without case;
    the words of text i are first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of at most `size` bytes, or one text if it is longer."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        low = offsets[first]
        bounds = offsets[first : last + 1] - low
        yield TextSlice(first, data[low : offsets[last]], bounds[:-1], bounds[1:])
        first = last


def find_words(texts: TextSlice, word_bytes: np.ndarray = SPACED, hashed: bool = True) -> Words:
    """Words are the longest runs of `word_bytes` within each text."""
    data = texts.data
    inside = np.zeros(len(data) + 2, bool)
    np.take(word_bytes, data, out=inside[1:-1])
    new_text = np.zeros(len(data) + 2, bool)
    new_text[texts.starts + 1] = True
    new_text[texts.ends + 1] = True
    edge = inside[1:] & (~inside[:-1] | new_text[1:])
    start = np.flatnonzero(edge[:-1])
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[2:])) + 1
    hashes = np.zeros(0, np.uint64)
    if hashed:
        hashes = RangeHashes(data, CASELESS_VALUES).of(start, end)
    first = np.append(np.searchsorted(start, texts.starts), len(start))
    return Words(start, end, hashes, first)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words of a text, or of all its words if it has fewer,
    with the index of the text that each belongs to. A text without words has none."""
    counts = words.counts()
    total = len(words.hash)
    runs = np.zeros(total, np.uint64)
    factor = 1
    for i in range(min(width, total)):
        runs[: total - i] += words.hash[i:] * np.uint64(factor)
        factor = factor * _ODD % (1 << 64)
    owners = words.owners()
    left = words.first[1:][owners] - np.arange(total)
    keep = left >= width
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        at, n = words.first[text], counts[text]
        power = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _ODD, np.uint64)])
        runs[at] = (words.hash[at : at + n] * power).sum(dtype=np.uint64) + np.uint64(n)
        keep[at] = True
    return mix(runs[keep]), owners[keep]
