"""Readable quality rules: an ordered list of threshold conditions learnt from labelled text statistics.

Sequential covering: a rule grows condition by condition on two thirds of the
texts it may still explain, is cut back on the others, and its texts are set
aside before the next one is learnt.  The rules become one conditional
expression over the statistics' columns, so applying them is plain Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.sampling import labelled_excerpts
from postlens.llm.words import SPACES, Texts, runs, slices, split_words, within

#: Counts of a text, in the order of statistics().
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_exclamations", "n_echoes",
)

#: What rules look at: each is one count for one unit of another.
RATES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
}

#: A text needs this many words, and at most this share of them in repeated three-word windows.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

#: Training texts for each label, and characters taken from each.
SAMPLE_PER_CLASS = 2000
SAMPLE_CHARS = 6000

#: Rules and conditions in a rule at most; share of bad texts that a rule must reach on texts it was not grown on.
MOST_RULES = 12
MOST_CONDITIONS = 3
LEAST_PRECISION = 0.8

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _per_text(texts: Texts, marked: np.ndarray) -> np.ndarray:
    """How many of each text's bytes are marked."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[texts.bounds[1:]] - total[texts.bounds[:-1]]


def statistics(texts: Texts) -> np.ndarray:
    """One row of COUNTS for each text.

    Words are what ASCII white space separates.  Repeated words lie in a
    three-word window that the text has more than once; a duplicate line has a
    word and equals an earlier one; an echo is a word equal to the one before.
    """
    data, n = texts.data, len(texts)
    words, hasher = split_words(texts, folded=False)

    at, window = runs(words, 3)
    _, which, times = np.unique(within(words.text[at], window), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.text), bool)
    for j in range(3):
        repeated[at[times[which] > 1] + j] = True

    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.concatenate([start[1:], [len(data)]]) if len(start) else start
    end = end - ((end > start) & (data[np.maximum(end - 1, 0)] == 10)) if len(start) else end
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_text = np.searchsorted(texts.bounds, start, side="right") - 1
    keys, first = np.unique(within(line_text, hasher(start, end)), return_index=True)
    lines = np.bincount(line_text, minlength=n)

    echo = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    visible = ~SPACES[data]
    return np.column_stack([
        np.bincount(words.text, minlength=n),
        _per_text(texts, visible & ((data & 0xC0) != 0x80)),
        _per_text(texts, _SYMBOLS[data]),
        lines - np.bincount(line_text[first], minlength=n),
        np.bincount(words.text[repeated], minlength=n),
        lines,
        _per_text(texts, _CAPITALS[data]),
        _per_text(texts, data == 33),
        np.bincount(words.text[1:][echo], minlength=n),
    ]).astype(np.int64)


def _counted(column: pa.Array) -> np.ndarray:
    parts = [statistics(texts) for _, texts in slices(column)]
    return np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)


def text_statistics(text: Column) -> Column:
    """COUNTS of a text as a struct; all are 0 for null."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(text: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in _counted(text).T], list(COUNTS))

    return counted(text)


@dataclass(frozen=True)
class Condition:
    """rate >= limit, or rate <= limit if not `least`."""

    rate: str
    least: bool
    limit: float

    def holds(self, rates: np.ndarray) -> np.ndarray:
        values = rates[:, list(RATES).index(self.rate)]
        return values >= self.limit if self.least else values <= self.limit

    def column(self, counts: Callable[[str], Column]) -> Column:
        value = _rate(counts, self.rate)
        return value >= self.limit if self.least else value <= self.limit

    def __str__(self) -> str:
        return f"{self.rate} {'>=' if self.least else '<='} {self.limit:g}"


Rule = tuple[Condition, ...]


def _rate(counts: Callable[[str], Column], name: str) -> Column:
    part, whole = RATES[name]
    return counts(part) / F.greatest(counts(whole), F.lit(1))


def _rates(counts: np.ndarray) -> np.ndarray:
    at = {name: counts[:, i] for i, name in enumerate(COUNTS)}
    return np.column_stack([at[part] / np.maximum(at[whole], 1) for part, whole in RATES.values()])


def covers(rule: Rule, rates: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rates) for c in rule]) if rule else np.ones(len(rates), bool)


def _grow(rates: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until only bad texts are left."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < MOST_CONDITIONS and bad[inside].any() and not bad[inside].all():
        share, best = np.log2(bad[inside].mean()), (1e-9, None)
        for name, values in zip(RATES, rates[inside].T):
            for limit in np.unique(np.quantile(values, np.linspace(0.01, 0.99, 60), method="nearest")):
                for least in (True, False):
                    hit = values >= limit if least else values <= limit
                    found = bad[inside][hit].sum()
                    if found and (gain := found * (np.log2(found / hit.sum()) - share)) > best[0]:
                        best = gain, Condition(name, least, float(limit))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(rates)
    return tuple(rule)


def _prune(rule: Rule, rates: np.ndarray, bad: np.ndarray) -> tuple[Rule, float]:
    """The beginning of the rule that separates texts it was not grown on best, and its precision there."""

    def worth(part: Rule) -> tuple[float, int]:
        hit = covers(part, rates)
        found = bad[hit].sum()
        return (2 * found - hit.sum()) / (hit.sum() + 2), -len(part)

    best = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)
    hit = covers(best, rates)
    return best, float((bad[hit].sum() + 1) / (hit.sum() + 2))


def learn(counts: np.ndarray, good: np.ndarray) -> list[Rule]:
    """Rules for texts to reject, in order; none if the labels do not differ."""
    rates, bad, rules = _rates(counts), good == 0, []
    while len(rules) < MOST_RULES and bad.any() and not bad.all():
        grown_on = np.arange(len(bad)) % 3 > 0
        rule = _grow(rates[grown_on], bad[grown_on])
        if not rule or grown_on.all():
            break
        rule, precision = _prune(rule, rates[~grown_on], bad[~grown_on])
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        left = ~covers(rule, rates)
        rates, bad = rates[left], bad[left]
    return rules


def fit(documents: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from labels.quality; held-out documents are not used."""
    examples, _ = labelled_excerpts(documents, labels, "quality", SAMPLE_PER_CLASS, SAMPLE_CHARS)
    return learn(_counted(pa.array([t for t, _ in examples], pa.string())), np.array([label for _, label in examples]))


def base_failed(counts: Callable[[str], Column]) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (counts("n_words") < LEAST_WORDS) | (counts("n_repeat_words") > MOST_REPEATED * counts("n_words"))


def verdict(rules: list[Rule], counts: Callable[[str], Column]) -> Column:
    """False for texts that a rule rejects: WHEN rule 1 THEN false WHEN rule 2 ... ELSE true."""
    chain = F.when(base_failed(counts), False)
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(counts)
        chain = chain.when(holds, False)
    return chain.otherwise(True)
