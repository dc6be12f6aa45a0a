"""Leaked benchmark items: exact and edited copies are found, other texts are left alone."""

from __future__ import annotations

import random

import numpy as np
from made_up import prose, table
from pyspark.sql import functions as F

from postlens.llm import decontamination


def _benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def _leaks(spark, texts, items) -> dict[int, set[int]]:
    documents = table(spark, texts)
    find = decontamination.finder(documents, _benchmark(spark, items))
    rows = documents.select("doc_id", find(F.col("text")).alias("found")).collect()
    return {r.doc_id: {x.item_id for x in r.found} for r in rows if r.found}


def test_exact_and_edited_copies(spark):
    items = [(i, prose(f"item{i}", 36, distinct=True)) for i in range(12)]
    texts = [f"{prose(i, 150)} {prose(i, 30, distinct=True)}" for i in range(60)]
    texts[3] = f"{texts[3]} {items[0][1]} {texts[4]}"
    texts[7] = items[1][1].upper().replace(" ", ",\n")
    for k, at in enumerate(range(20, 28)):
        pick, words = random.Random(k), items[k][1].split()
        for i in pick.sample(range(len(words)), 6):
            words[i] = pick.choice(["", "other", f"{words[i]} also"])
        texts[at] = f"{texts[at]} {' '.join(words)}"
    texts[40] = f"{items[5][1]} {texts[40]} {items[6][1]} {items[6][1]}"
    expected = {3: {0}, 7: {1}, 40: {5, 6}} | {20 + k: {k} for k in range(8)}
    assert _leaks(spark, texts, items) == expected


def test_item_that_most_documents_have_is_still_found(spark):
    item = prose("common", 30, distinct=True)
    texts = [f"{prose(i, 50)} {item}" if i % 3 else prose(i, 50) for i in range(60)]
    assert _leaks(spark, texts, [(1, item)]) == {i: {1} for i in range(60) if i % 3}


def test_edited_copies_of_a_widely_leaked_item(spark):
    """Every text whose alignment with the item reaches the threshold is found, whichever of its words are left."""
    item = prose("leaked", 16, distinct=True)
    texts = []
    for i in range(400):
        pick, words = random.Random(i), item.split()
        for at in pick.sample(range(16), 4):
            words[at] = f"changed{i}"
        texts.append(f"{prose(i, 40)} {' '.join(words)}" if i % 2 else prose(i, 40))
    code = {word: n for n, word in enumerate(sorted({w for t in [item, *texts] for w in t.lower().split()}))}
    coded = lambda text: np.array([code[w] for w in text.lower().split()])
    joined = lambda text: any(three in text for three in (" ".join(item.split()[i : i + 3]) for i in range(14)))
    expected = {i: {1} for i, t in enumerate(texts) if joined(t) and decontamination.alignment(coded(t), coded(item)) >= decontamination.LEAKED}
    assert len(expected) > 100
    assert _leaks(spark, texts, [(1, item)]) == expected


def test_stray_words_of_an_item_before_its_copy(spark):
    item = prose("stray", 20, distinct=True)
    words = item.split()
    texts = [f"{prose(n, 50)} {' '.join(words[-3:])} {prose(-n, n)} {item}" for n in range(1, 25)]
    assert _leaks(spark, texts, [(1, item)]) == {i: {1} for i in range(24)}
    texts = [f"{' '.join(words[:3])} {prose(-n, n)} {' '.join(words[4:15])}" for n in range(1, 25)]
    assert _leaks(spark, texts, [(1, item)]) == {i: {1} for i in range(24)}


def test_odd_rows(spark):
    item = prose("x", 20, distinct=True)
    items = [(1, None), (None, item), (2, ""), (3, "two words"), (4, item), (4, item)]
    assert _leaks(spark, [None, "", "two words", item], items) == {3: {4}}
    assert _leaks(spark, ["text"], []) == {}
    assert _leaks(spark, [], items) == {}


def test_alignment_against_the_full_table():
    def plain(text, item) -> float:
        best, rows = 0, [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
        for i, a in enumerate(item, 1):
            for j, b in enumerate(text, 1):
                equal = decontamination.MATCH if a == b else -decontamination.CHANGE
                rows[i][j] = max(0, rows[i - 1][j - 1] + equal, rows[i - 1][j] - decontamination.GAP, rows[i][j - 1] - decontamination.GAP)
                best = max(best, rows[i][j])
        return best / (decontamination.MATCH * max(1, len(item)))

    pick = np.random.default_rng(0)
    for _ in range(200):
        text, item = pick.integers(0, 5, pick.integers(0, 30)), pick.integers(0, 5, pick.integers(0, 12))
        assert decontamination.alignment(text, item) == plain(text, item)
