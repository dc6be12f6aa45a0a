"""Raked weights against their targets, and the size of the sample."""

from __future__ import annotations

import pytest
from made_up import prose, table
from pyspark.sql import functions as F

from postlens.llm import mixing


def _cells(spark, rows):
    return spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")


def test_raking_meets_all_margins(spark):
    rows = [(s, lang, t, 10 + 7 * i * j + k) for i, s in enumerate("abc") for j, lang in enumerate(["en", "fr"]) for k, t in enumerate("xy")]
    targets = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "source string, target double"),
        "lang": spark.createDataFrame([("en", 0.6), ("fr", 0.2), ("xx", 0.2)], "lang string, target double"),
        "topic": spark.createDataFrame([("x", 0.5), ("y", 0.5)], "topic string, target double"),
    }
    fitted = mixing.rake(_cells(spark, rows), targets)
    for margin, wanted in (("source", {"a": 0.5, "b": 0.3, "c": 0.2}), ("lang", {"en": 0.75, "fr": 0.25}), ("topic", {"x": 0.5, "y": 0.5})):
        found = {r[0]: r[1] for r in fitted.groupBy(margin).agg(F.sum("mass")).collect()}
        assert found == pytest.approx(wanted, rel=0.02)


def test_chances_add_up_to_the_share_even_if_some_cells_are_taken_whole(spark):
    cells = _cells(spark, [("a", "en", "x", 10), ("b", "en", "x", 1000), ("c", "en", "x", 0)]).withColumn("mass", F.expr("if(source = 'a', 0.5, 0.5)"))
    chance = {r.source: r.chance for r in mixing.chances(cells, 0.4).collect()}
    assert chance["a"] == 1 and chance["b"] == pytest.approx((0.4 * 1010 - 10) / 1000) and chance["c"] == 0


def test_documents_keep_their_columns_and_the_sample_its_size(spark):
    documents = table(spark, [prose(i, 40 + i) for i in range(400)]).withColumn("mix", F.lit(1)).withColumn("cell", F.lit(2))
    rows = mixing.mixed(documents)
    assert sorted(rows.columns) == sorted(documents.columns)
    rows = rows.collect()
    assert len(rows) == 400 and all(r.mix.tokens == 40 + r.doc_id and r.cell == 2 for r in rows)
    taken = sum(r.mix.tokens for r in rows if r.mix.taken) / sum(r.mix.tokens for r in rows)
    assert 0.4 < taken < 0.6


def test_topics(spark):
    texts = ["The court, a law!", "software and LAW data", "nothing here", None, "law software"]
    rows = mixing.mixed(table(spark, texts)).collect()
    assert {r.doc_id: r.mix.topic for r in rows} == {0: "law", 1: "technology", 2: "other", 3: "other", 4: "law"}


def test_odd_rows(spark):
    rows = [(0, None, None, None), (None, "some words", None, "web"), (1, "", "en", None), (1, "", "en", None), (2, "w " * 200_000, "en", "web")]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == 5 and not any(r.mix.taken for r in found if r.mix.tokens == 0)
    assert {(r.mix.source, r.mix.lang) for r in found} == {("unknown", "unknown"), ("web", "unknown"), ("unknown", "en"), ("web", "en")}
    assert mixing.mixed(table(spark, [])).count() == 0
