"""Periodic runs of words, compared with a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

from made_up import prose, table
from pyspark.sql import functions as F

from postlens.llm.jobs import periodic_run_report
from postlens.llm.periodic_runs import periodic_runs


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _repetitive(pick: random.Random) -> str:
    """Made-up text of few different words with repeated stretches, some of them nested."""
    letters, words = "abcdefghij"[: pick.choice([1, 2, 3, 10])], []
    while len(words) < pick.choice([5, 40, 200]):
        unit = [pick.choice(letters) for _ in range(pick.randint(1, 7))]
        if pick.random() < 0.3:
            unit = unit * pick.randint(2, 6) + [pick.choice(letters)]
        words += (unit * 9)[: pick.randint(1, 9 * len(unit))]
    return pick.choice([" ", "\n", " \t"]).join(words)


def test_equals_brute_force(spark):
    pick = random.Random(4)
    texts = [_repetitive(pick) for _ in range(600)] + [prose(i) for i in range(20)]
    found = table(spark, texts).select("doc_id", periodic_runs(F.col("text")).alias("f")).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        words = text.split()
        expected = _runs(words)
        assert [tuple(r) for r in row.f.runs] == expected, text
        assert row.f.collapsed == _collapsed(words, expected)
        assert row.f.n_words == len(words)


def test_one_long_repetition_and_overlap_free_text(spark):
    overlap_free = " ".join("ab"[bin(i).count("1") % 2] for i in range(1 << 14))
    texts = ["la " * 50_000, f"{prose(1)} " + "so it goes " * 20_000, overlap_free]
    rows = table(spark, texts).select("doc_id", periodic_runs(F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [[tuple(r) for r in row.f.runs] for row in rows] == [[(0, 50_000, 1)], [(120, 60_000, 3)], []]


def test_odd_rows(spark):
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "é é é é é é", "a a a a a a", "x" * 100_000]
    rows = periodic_run_report(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_runs for r in rows] == [0, 0, 0, 0, 0, 1, 1, 1, 0]
    empty = hashlib.sha256(b"").hexdigest()
    assert all((r.start, r.length, r.period, r.exponent_milli) == (None,) * 4 and r.runs_sha256 == empty for r in rows[:5])
    assert rows[0].collapsed_sha256 == empty
    assert (rows[5].start, rows[5].length, rows[5].period, rows[5].exponent_milli) == (0, 6, 1, 6000)
    assert rows[5].runs_sha256 == hashlib.sha256(b"0,6,1\n").hexdigest()
    assert rows[6].collapsed_sha256 == hashlib.sha256("é".encode()).hexdigest()
    assert periodic_run_report(table(spark, [])).count() == 0
