"""Ranked search, compared with scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from made_up import prose, table

from postlens.llm import lexical_search
from postlens.llm.lexical_search import build_index, search, searched


def _terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower)


def _ranked(documents: list[tuple[int, str | None]], queries: list[tuple[int, str | None]], most: int = 10) -> list[tuple]:
    counts = [(i, Counter(_terms(text))) for i, text in documents]
    counts = [(i, c) for i, c in counts if c]
    words, having = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    result = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            damping = 10 + 90 * c.total() * len(counts) // words
            weigh = lambda t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * having[t] + 1)))
            scores.append((-sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 8 * damping)) for t in set(_terms(text)) if t in c), i))
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1)]
    return sorted(result)


def _queries(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def _documents() -> list[tuple[int, str | None]]:
    pick = random.Random(8)
    texts = [prose(i, pick.choice([1, 12, 90, 900]), pick.choice(["en", "fr", "de"]), i % 3 == 0) for i in range(400)]
    texts += [texts[7]] * 40 + ["Salt " * 30, "salt", "SALT, salt; Été", None, "", " .,- "]
    return [(1000 - i, text) for i, text in enumerate(texts)]


def test_equals_scoring_every_document(spark, monkeypatch):
    # Small blocks, so that there are many of documents and of queries.
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 60)
    documents = _documents()
    queries = [(i, prose(f"q{i}", 5 + i % 20, ["en", "fr", "de"][i % 3])) for i in range(25)]
    queries += [(50, "salt"), (51, documents[7][1]), (52, "nowhere"), (53, None), (54, ""), (55, "Été été salt")]
    index = build_index(table(spark, documents).repartition(7)).persist()
    found = search(index, _queries(spark, queries)).collect()
    assert sorted(tuple(r) for r in found) == _ranked(documents, queries)
    few = search(index, _queries(spark, queries), most=3).collect()
    assert sorted(tuple(r) for r in few) == _ranked(documents, queries, 3)
    index.unpersist()


def test_most_documents_are_excluded_unscored(spark):
    """The signatures leave few documents to score exactly."""
    import numpy as np
    import pyarrow as pa

    texts = [prose(i, 100, distinct=True) for i in range(2000)]
    batch = pa.record_batch([pa.array(range(2000)), pa.array(texts)], ["doc_id", "text"])
    wanted = np.unique(lexical_search.split_words(next(lexical_search.slices(pa.array([texts[5]])))[1])[0].hash)
    seen = 0
    for block, signature in lexical_search._blocks(lexical_search._build(iter([batch]))):
        steps = np.ones((len(lexical_search.LEVELS), len(block.ids)))
        seen += int((lexical_search._bounds(wanted, np.ones(len(wanted)), signature, steps) >= 30).sum())
    assert 1 <= seen <= 20


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert searched(none, _queries(spark, [(1, "salt")])).count() == 0
    assert searched(table(spark, ["salt"]), _queries(spark, [])).count() == 0
    repeated = table(spark, [(1, "salt trade"), (1, "salt trade"), (2, "wool"), (3, "bread")])
    found = searched(repeated, _queries(spark, [(9, "salt"), (9, "salt"), (None, "salt")])).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in found] == [(9, 1, 1), (9, 2, 1)]
