"""Words of whole text columns as numpy arrays, without a Python loop per word.

A word's 64-bit hash comes from prefix sums of a polynomial over its bytes, so
a block of text costs a few array passes whatever its number of words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from sys import getsizeof

import numpy as np
import pyarrow as pa

# Text handled at once, in bytes; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

# Bytes that separate words: ASCII white space, or every ASCII byte but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """Words of a block of texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def texts(self, at: np.ndarray) -> list[bytes]:
        """The words of the given numbers."""
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.start[at].tolist(), self.end[at].tolist())]

    def hashes(self, most_bytes: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``most_bytes`` bytes."""
        end = self.end if most_bytes is None else np.minimum(self.end, self.start + most_bytes)
        return mixed((self.sums[end] - self.sums[self.start]) * _powers(_INVERSE, len(self.data) + 1)[self.start])


_kept: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    have = _kept.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 * BLOCK_BYTES:
            _kept[base] = have
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash's information over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def rolling(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive hashes (n of the same sequence or not: the caller knows the borders)."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + h[k:len(h) - n + 1 + k]
    return mixed(out)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``BLOCK_BYTES`` of text each."""
    offsets = text_bytes(column)[1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        yield at, min(to, len(column))
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False,
                marks: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Split each text of a column at runs of separator bytes, and between a byte of the first of ``marks`` and one of the second."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:] & ~inside[:-1]
    border = offsets[1:-1]
    begins[border] = inside[border + 1]
    ends = inside[:-1] & ~inside[1:]
    ends[border] = inside[border]
    if marks:
        apart = np.flatnonzero(marks[0][data[:-1]] & marks[1][data[1:]]) + 1
        begins[apart] = ends[apart] = True
    start = np.flatnonzero(begins)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, len(data)), out=sums[1:])
    return Words(data, start, np.flatnonzero(ends), np.searchsorted(start, offsets), sums)


class KnownWords:
    """Token ids of words, each found once and then remembered.

    ``find`` gives the ids of a list of new words in one array, and how many
    each has. When the words take about ``most_bytes``, the memory starts anew.
    """

    # What a remembered word takes besides itself.
    WORD_BYTES = 100

    def __init__(self, find: Callable[[list], tuple[np.ndarray, np.ndarray]], most_bytes: int):
        self.find, self.most_bytes = find, most_bytes
        self._forget()

    def _forget(self) -> None:
        self.taken = 0
        self.number = defaultdict(count().__next__)
        self.first, self.found = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def ids(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids begin (and the last ones end)."""
        if self.taken > self.most_bytes:
            self._forget()
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        new = list(islice(reversed(self.number), len(self.number) - len(self.first) + 1))[::-1]
        if new:
            found, sizes = self.find(new)
            self.taken += len(new) * self.WORD_BYTES + sum(map(getsizeof, new)) + found.nbytes
            self.found = np.concatenate([self.found, found.astype(np.int32)])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes, dtype=np.int64)])
        sizes = self.first[at + 1] - self.first[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.found[np.arange(ends[-1]) + np.repeat(self.first[at] - ends[:-1], sizes)], ends
