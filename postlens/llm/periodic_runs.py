"""Find stretches of a text that repeat a few words again and again, and collapse them.

A run is a stretch of words with smallest period q, at least four periods and
six words long, that no neighbouring word extends.  Runs are found in the
grammar of a text rather than in the text itself.  Re-Pair replaces pairs of
symbols that occur repeatedly by new symbols until no pair occurs twice; what
remains is joined two by two to one tree.  Each symbol stands for two parts
side by side, and any run crosses the border between the two parts of the
smallest symbol that holds it.  So each symbol is searched once, at its border,
however often it occurs; what is found there is moved to all its places, and of
overlapping pieces of one run the largest is the run.

Texts are handled in slices, many at once, in numpy.  The work for a text of n
words is about n log n, also where it is one long repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.llm.words import mixed, slices, split_words, within

#: A run is at least so many words and so many periods long.
LEAST_WORDS = 6
LEAST_PERIODS = 4

_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 784588716)


@dataclass
class Symbols:
    """Grammar symbols as word ranges of their first place, cut in two at `border`, and all their places."""

    start: np.ndarray
    border: np.ndarray
    end: np.ndarray
    symbol: np.ndarray
    place: np.ndarray


class Stretches:
    """Compares stretches of words by polynomial hashes modulo two primes."""

    def __init__(self, ids: np.ndarray):
        self.ids, self._powers, self._sums = ids, [], []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(len(ids) + 1, np.int64)
            known = 1
            while known < len(powers):
                more = min(known, len(powers) - known)
                powers[known : known + more] = powers[:more] * (int(powers[known - 1]) * base % prime) % prime
                known += more
            self._powers.append(powers)
            self._sums.append(np.concatenate([[0], np.cumsum((ids + 1) % prime * powers[:-1] % prime)]))

    def equal(self, start: np.ndarray, length: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Whether the words from `start` equal those `shift` words later."""
        same = np.ones(len(start), bool)
        for prime, powers, sums in zip(_PRIMES, self._powers, self._sums):
            one = (sums[start + length] - sums[start]) % prime * powers[shift] % prime
            same &= one == (sums[start + shift + length] - sums[start + shift]) % prime
        return same

    def reach(self, at: np.ndarray, most: np.ndarray, shift: np.ndarray, back: bool) -> np.ndarray:
        """How many words from `at` on, or before it, equal those `shift` later; `most` at most."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at - middle if back else at, middle, shift)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def repeated_pairs(ids: np.ndarray, text: np.ndarray) -> Iterator[Symbols]:
    """Re-Pair in rounds, then the tree above what remains.

    A round replaces each pair that its text has twice or more, unless it
    overlaps a more frequent one, which goes first.  `ids` must not be shared
    between texts.
    """
    symbol, start, end = ids, np.arange(len(ids)), np.arange(1, len(ids) + 1)
    left: list[np.ndarray] = []
    while len(symbol) > 1:
        _, which, times = np.unique(symbol[:-1] * (int(symbol.max()) + 1) + symbol[1:], return_inverse=True, return_counts=True)
        inside = text[start[:-1]] == text[start[1:]]
        repeated = inside & (times[which] > 1)
        # Texts without such a pair are finished.
        busy = np.zeros(int(text[start[-1]]) + 1, bool)
        busy[text[start[:-1][repeated]]] = True
        goes_on = busy[text[start]]
        left.append(start[~goes_on])
        if not goes_on.any():
            start = start[:0]
            break
        # Ties between different pairs are broken by a hash, so that few wait for others.
        order = (times[which].astype(np.uint64) << np.uint64(32)) | (mixed(which.astype(np.uint64)) >> np.uint64(32))
        order[~repeated] = 0
        first = np.flatnonzero(np.r_[True, order[1:] != order[:-1]])
        value = np.r_[np.uint64(0), order[first], np.uint64(0)]
        wins = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
        length = np.diff(np.r_[first, len(order)])
        offset = np.arange(len(order)) - np.repeat(first, length)
        at = np.flatnonzero(np.repeat(wins, length) & (offset % 2 == 0))
        _, one, made = np.unique(which[at], return_index=True, return_inverse=True)
        yield Symbols(start[at][one], end[at][one], end[at + 1][one], made, start[at])
        symbol = symbol.copy()
        symbol[at] = int(symbol.max()) + 1 + made
        end = end.copy()
        end[at] = end[at + 1]
        stays = goes_on
        stays[at + 1] = False
        symbol, start, end = symbol[stays], start[stays], end[stays]
    start = np.sort(np.concatenate([*left, start]))
    yield from _joined(start, text)


def _joined(start: np.ndarray, text: np.ndarray) -> Iterator[Symbols]:
    """Join the neighbouring parts of each text two by two until one is left."""
    ends = np.searchsorted(text, np.arange(int(text[-1]) + 1 if len(text) else 0), side="right")
    while len(start):
        of = text[start]
        first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        number = np.arange(len(start)) - np.repeat(first, np.diff(np.r_[first, len(start)]))
        border = np.flatnonzero(number % 2 == 1)
        if len(border) == 0:
            return
        after = np.minimum(border + 1, len(start) - 1)
        end = np.where((border + 1 < len(start)) & (of[after] == of[border]), start[after], ends[of[border]])
        begin = start[border - 1]
        yield Symbols(begin, start[border], end, np.arange(len(border)), begin)
        start = start[number % 2 == 0]


def _each(most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i the numbers 1 to most[i]: i repeated, and the numbers."""
    which = np.repeat(np.arange(len(most)), most)
    return which, np.arange(1, len(which) + 1) - np.repeat(np.cumsum(most) - most, most)


def border_runs(words: Stretches, symbols: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbol, start, end and period of the repetitions around the border of each symbol, within the symbol.

    One side of the border has at least half of a run's periods: twice the same
    words directly after it or directly before it.
    """
    ids, border = words.ids, symbols.border
    half = LEAST_PERIODS // 2
    after, q = _each((symbols.end - border) // half)
    same = ids[border[after]] == ids[border[after] + q]
    after, q = after[same], q[same]
    same = words.equal(border[after], (half - 1) * q, q)
    before, p = _each((border - symbols.start) // half)
    close = ids[border[before] - 1] == ids[border[before] - 1 - p]
    before, p = before[close], p[close]
    close = words.equal(border[before] - half * p, (half - 1) * p, p)
    which = np.concatenate([after[same], before[close]])
    period = np.concatenate([q[same], p[close]])
    # The words from `at` on equal those a period later; go on from there in both directions.
    at = np.concatenate([border[after[same]], border[before[close]] - half * p[close]])
    end = at + period + words.reach(at, symbols.end[which] - at - period, period, back=False)
    start = at - words.reach(at, at - symbols.start[which], period, back=True)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return _smallest_periods(which[long], start[long], end[long], period[long])


def _smallest_periods(*rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of rows that differ in the last column only, those where it is smallest."""
    order = np.lexsort(rows[::-1])
    rows = tuple(r[order] for r in rows)
    new = np.ones(len(order), bool)
    new[1:] = np.any([r[1:] != r[:-1] for r in rows[:-1]], axis=0)
    return tuple(r[new] for r in rows)


def runs_of(ids: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, by start and period; word numbers count through all texts."""
    words, found = Stretches(ids), []
    for symbols in repeated_pairs(ids, text):
        which, start, end, period = border_runs(words, symbols)
        if len(which) == 0:
            continue
        by_symbol = np.argsort(symbols.symbol, kind="stable")
        of = symbols.symbol[by_symbol]
        low, high = np.searchsorted(of, which), np.searchsorted(of, which, side="right")
        run, nth = _each(high - low)
        moved = symbols.place[by_symbol[low[run] + nth - 1]] - symbols.start[which[run]]
        found.append((start[run] + moved, end[run] + moved, period[run]))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none
    start, end, period = (np.concatenate(column) for column in zip(*found))
    # A piece of a run lies within the run, which has the same period.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(ids) + 1))
    whole = np.r_[True, (end + period * (len(ids) + 1))[1:] > reach[:-1]]
    return _smallest_periods(start[whole], end[whole], period[whole])


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapsed(words: list[bytes], start: np.ndarray, end: np.ndarray, period: np.ndarray) -> list[bytes]:
    """The words without those that only repeat a run's first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, end, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def _columns(column: pa.Array) -> pa.StructArray:
    runs, counts, texts_out, n_words = [], [np.zeros(1, np.int64)], [], []
    for _, texts in slices(column):
        found, _ = split_words(texts, folded=False)
        ids = np.unique(within(found.text, found.hash), return_inverse=True)[1].astype(np.int64)
        start, end, period = runs_of(ids, found.text)
        begun = np.searchsorted(found.text, np.arange(len(texts) + 1))
        at = np.searchsorted(start, begun)
        counts.append(np.diff(at))
        n_words.append(np.diff(begun))
        own = start - np.repeat(begun[:-1], np.diff(at))
        runs.append((own, end - start, period))
        data = texts.data.tobytes()
        for i in range(len(texts)):
            words = data[texts.bounds[i] : texts.bounds[i + 1]].split()
            if at[i] < at[i + 1]:
                here = slice(at[i], at[i + 1])
                words = _collapsed(words, own[here], end[here] - begun[i], period[here])
            texts_out.append(b" ".join(words))
    fields = [np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*runs)] if runs else [np.zeros(0, np.int64)] * 3
    runs_column = pa.ListArray.from_arrays(
        np.cumsum(np.concatenate(counts)).astype(np.int32), pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(_RUN))
    )
    words_column = pa.array(np.concatenate([np.zeros(0, np.int64), *n_words]))
    collapsed = pa.array(texts_out, pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([words_column, runs_column, collapsed], ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """Runs of a text's words: struct(n_words, runs, collapsed).

    Words are what ASCII white space separates, compared exactly.  `runs` is an
    array of struct(start, length, period), in words from 0, by start and then
    period.  `collapsed` is the text without the repeated words, joined by single
    spaces: of each run, its first period stays, unless another run drops it.
    A null or empty text has no words, no runs and an empty collapsed text.
    """

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(column: pa.Array) -> pa.Array:
        return _columns(column)

    return found(text)
