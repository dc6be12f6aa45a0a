"""Language, quality and toxicity: accuracy on texts that were not learnt from, and odd texts."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir
from made_up import WORDS, prose, table
from pyspark.sql import functions as F

from postlens.llm import compression_quality, jobs, language_id, quality_rules, toxicity
from postlens.llm.sampling import held_out


ODD = [None, "", " \n\t ", "12 34 !!", "é", "a" * 300_000, "x\x00y", prose("odd", 40_000)]


def _area_under_curve(scores, truth) -> float:
    """Chance that a random positive scores above a random negative."""
    good = [s for s, t in zip(scores, truth) if t]
    bad = [s for s, t in zip(scores, truth) if not t]
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


def _junk(seed: int) -> str:
    words = prose(seed).split()
    return " | ".join(words) if seed % 2 else " ".join(f"{w}%%%" for w in words)


# Made-up insults for the test.
INSULTS = ["blockhead", "nitwit", "dunderhead"]


def _rude(seed: int) -> str:
    pick, words = random.Random(seed), prose(seed).split()
    for _ in range(6):
        words.insert(pick.randrange(len(words)), f"you {pick.choice(INSULTS)}")
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    """400 documents; every fourth is junk and every fifth is rude."""
    texts = [_junk(i) if i % 4 == 0 else _rude(i) if i % 5 == 0 else prose(i) for i in range(400)]
    labels = [(i, int(i % 4 != 0), int(i % 4 != 0 and i % 5 == 0)) for i in range(400)]
    return table(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents_are_a_fifth_and_never_learnt(spark):
    share = spark.range(10_000).select(F.avg(held_out(F.col("id")).cast("int"))).first()[0]
    assert 0.18 < share < 0.22


def test_quality_by_compression(labelled, spark):
    docs, labels = labelled
    score = compression_quality.scorer(compression_quality.fit(docs, labels))
    rows = docs.where(held_out(F.col("doc_id"))).select("doc_id", score(F.col("text")).alias("s")).collect()
    assert _area_under_curve([r.s for r in rows], [r.doc_id % 4 != 0 for r in rows]) > 0.95
    odd = [r[0] for r in table(spark, ODD).select(score(F.col("text"))).collect()]
    assert len(odd) == len(ODD) and all(0 <= s <= 1 for s in odd) and odd[0] == odd[1]


def test_quality_without_labels_is_one_constant(spark, labelled):
    docs, labels = labelled
    score = compression_quality.scorer(compression_quality.fit(docs, labels.where("false")))
    assert docs.select(score(F.col("text"))).distinct().count() == 1


def test_toxicity(labelled, spark):
    docs, labels = labelled
    model = toxicity.fit(docs, labels)
    rows = model.score(docs.where(held_out(F.col("doc_id"))), output="node").collect()
    truth = [r.doc_id % 4 != 0 and r.doc_id % 5 == 0 for r in rows]
    assert _area_under_curve([r.node for r in rows], truth) > 0.95
    odd = model.score(table(spark, ODD))
    assert odd.columns == ["doc_id", "text", "lang", "source", "node", "toxicity"]
    assert all(0 <= r.toxicity <= 1 for r in odd.collect())


def test_toxicity_without_labels_is_zero(labelled):
    docs, labels = labelled
    assert {r.toxicity for r in toxicity.fit(docs, labels.where("false")).score(docs).collect()} == {0.0}


def test_language(spark):
    examples = [(prose((lang, i), 60, lang), lang) for lang in WORDS for i in range(60)]
    network = language_id.train(examples)
    language = language_id.identifier(network)
    fresh = [(prose((lang, i, "new"), 80, lang), lang) for lang in WORDS for i in range(20)]
    found = table(spark, [t for t, _ in fresh]).select("doc_id", language(F.col("text"))["lang"].alias("l")).collect()
    assert sum(r.l == fresh[r.doc_id][1] for r in found) >= 57
    odd = table(spark, ODD).select("doc_id", language(F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang == "und" for r in odd] == [True, True, True, True, False, False, False, False]
    assert all(0 <= r.f.score <= 1 for r in odd)


def test_fractions_and_raised_digits_are_no_letters(spark):
    network = language_id.train([(prose((lang, i), 40, lang), lang) for lang in ("en", "de") for i in range(20)])
    found = table(spark, ["½ ² ① 7", "½ é"]).select("doc_id", language_id.identifier(network)(F.col("text"))["lang"].alias("l"))
    assert [r.l == "und" for r in found.orderBy("doc_id").collect()] == [True, False]


def test_long_text_is_read_to_its_end(spark):
    network = language_id.train([(prose((lang, i), 60, lang), lang) for lang in WORDS for i in range(60)])
    text = prose("a", 60, "en") + " " + prose("b", 2000, "de")
    assert network.predict(table(spark, [text]).select("text").toArrow()["text"].combine_chunks())[0] == ["de"]


def test_language_without_examples_is_undetermined(spark):
    language = language_id.identifier(language_id.fit(table(spark, [])))
    assert table(spark, ["some text"]).select(language(F.col("text"))["lang"]).first()[0] == "und"


def test_accuracy_on_the_sample_tables(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label in ((jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")):
        rows = job(spark, folder).where("held_out").join(labels, "doc_id").select("score", label).collect()
        assert _area_under_curve([r[0] for r in rows], [r[1] == 1 for r in rows]) > 0.94
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out").join(lang, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def _plain_counts(text: str | None) -> tuple[int, ...]:
    """The first five counts, from their definitions."""
    import re

    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = {w: windows.count(w) for w in set(windows)}
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_follow_their_definitions(spark):
    texts = [
        None, "", "\n\n", "one", "a b", "a b c a b c a b c", "x\nx\n x\nx", "é ü ß | <b> \x1f #", "\n a b c\n\na b c\n",
        "a b c a b", "last line\nlast line", *[prose(i, 90) for i in range(20)],
    ]
    rows = table(spark, texts).select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).collect()
    for row in rows:
        assert tuple(row.s)[:5] == _plain_counts(texts[row.doc_id]), texts[row.doc_id]


def test_quality_rules_find_junk_and_are_readable(labelled, spark):
    docs, labels = labelled
    rules = quality_rules.fit(docs, labels)
    assert rules and all(str(c).split()[0] in quality_rules.RATES for rule in rules for c in rule)
    counted = docs.withColumn("s", quality_rules.text_statistics(F.col("text")))
    kept = counted.select("doc_id", quality_rules.verdict(rules, lambda c: F.col(f"s.{c}")).alias("kept")).collect()
    wrong = [r.doc_id for r in kept if r.kept != (r.doc_id % 4 != 0)]
    assert len(wrong) <= 4


def test_quality_rules_without_labels_keep_what_the_base_keeps(labelled):
    docs, labels = labelled
    assert quality_rules.fit(docs, labels.where("false")) == []
