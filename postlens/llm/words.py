"""Words and word shingles of whole Arrow string columns, hashed without a Python loop over words.

Everything here works on one batch of texts at a time. Word hashes come from
one running polynomial sum over the bytes, so that the hash of any stretch of
bytes costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Byte to 1 where it is one of the six ASCII white-space characters.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: Byte to the byte that stands for it in a folded word; 0 separates words.
FOLDED = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)],
    dtype=np.uint8,
)


@dataclass
class Texts:
    """Texts laid end to end: text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words in order: their text's number, their byte range and a 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into runs of whole texts; yields the first row and the texts.

    A null counts as an empty text. A text longer than most_bytes is a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield first, Texts(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit given."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base to the power of 0, 1, ... n - 1, modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes stretches of bytes of one buffer; equal stretches have equal hashes anywhere."""

    def __init__(self, data: np.ndarray):
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= _powers(_BASE, len(data))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self._down = _powers(_BASE_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])


def split_words(texts: Texts, folded: bool = True) -> tuple[Words, Hasher]:
    """Words of each text.

    folded: words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lower-cased. Otherwise they are what ASCII white space separates.
    """
    data = FOLDED[texts.data] if folded else texts.data
    inside = data != 0 if folded else ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.bounds] = True
    after_gap = np.ones(len(data), bool)
    after_gap[1:] = ~inside[:-1]
    before_gap = np.ones(len(data), bool)
    before_gap[:-1] = ~inside[1:]
    start = np.flatnonzero(inside & (after_gap | edge[:-1]))
    end = np.flatnonzero(inside & (before_gap | edge[1:])) + 1
    hasher = Hasher(data)
    text = np.searchsorted(texts.bounds, start, side="right") - 1
    return Words(text, start, end, hasher(start, end)), hasher


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of `size` words of one text."""
    n = len(words.text)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.text[: n - size + 1] == words.text[size - 1 :])
    h = np.zeros(len(at), np.uint64)
    for j in range(size):
        h = h * _BASE + words.hash[at + j]
    return at, mixed(h)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of each run of `size` words, text by text.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    if len(words.text) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, h = runs(words, size)
    text = words.text[at]
    first = np.flatnonzero(np.r_[True, words.text[1:] != words.text[:-1]])
    count = np.diff(np.r_[first, len(words.text)])
    if (short := count < size).any():
        begun, length, total = first[short], count[short], np.zeros(int(short.sum()), np.uint64)
        for j in range(size - 1):
            more = j < length
            total[more] = total[more] * _BASE + words.hash[begun[more] + j]
        text, h = np.r_[text, words.text[begun]], np.r_[h, mixed(total)]
        order = np.argsort(text, kind="stable")
        text, h = text[order], h[order]
    return text, h


def within(text: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return mixed(h + (text.astype(np.uint64) + np.uint64(1)) * _BASE)
