"""Sentiment learnt from signs. All posts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from postlens.operators.analytics import topic_cooccurrence
from postlens.operators.sentiment import topic_sentiment, with_words
from postlens.operators.spatial import geo_clusters
from postlens.sources.settings import TopicRule

GOOD, BAD = "fast stable love great works neat".split(), "crash slow broken hate lost bug".split()
COMMON = "the database index for our team today with new query".split()


def _posts(spark, rows):
    return spark.createDataFrame(rows, "text string, topics array<string>, date string")


def _text(pick: random.Random, good: bool, sign: bool) -> str:
    words = pick.choices(COMMON, k=8) + pick.choices(GOOD if good else BAD, k=2)
    pick.shuffle(words)
    return " ".join(words) + (pick.choice([" 👍", " :)", " 🚀"] if good else [" 👎", " :(", " 😡"]) if sign else "")


def test_labels_come_from_signs_that_the_model_does_not_see(spark):
    texts = ["Works :) 👍", "Lost 👎", "Well 👍👎", "Nothing", "12:30 (sic)"]
    rows = with_words(_posts(spark, [(t, [], "") for t in texts])).select("label", "words").collect()
    assert [r.label for r in rows] == [1, 0, None, None, None]
    assert [r.words for r in rows[:3]] == [["works"], ["lost"], ["well"]]


def test_posts_without_signs_are_judged(spark):
    pick = random.Random(5)
    rows = [(_text(pick, i % 2 == 0, True), ["Other"], "2026-05-04 10:00:00") for i in range(800)]
    rows += [(_text(pick, i % 10 < 8, False), ["Liked"], "2026-05-05 10:00:00") for i in range(200)]
    rows += [(_text(pick, i % 10 < 1, False), ["Disliked", "Liked"], "2026-05-06 10:00:00") for i in range(200)]
    found = {(str(r.day), r.topic): r for r in topic_sentiment(_posts(spark, rows)).collect()}
    assert set(found) == {("2026-05-04", "Other"), ("2026-05-05", "Liked"), ("2026-05-06", "Liked"), ("2026-05-06", "Disliked")}
    assert all(r.accuracy > 0.95 and r.low < r.favourable_share < r.high for r in found.values())
    liked, disliked = found[("2026-05-05", "Liked")], found[("2026-05-06", "Disliked")]
    assert liked.posts == disliked.posts == 200
    assert liked.low < 0.8 < liked.high and disliked.low < 0.1 < disliked.high


def test_every_post_is_read_once_to_learn_and_once_to_judge(spark):
    read, pick = spark.sparkContext.accumulator(0), random.Random(6)

    def counted(text):
        read.add(1)
        return text

    posts = _posts(spark, [(_text(pick, i % 2 == 0, True), ["A"], "2026-05-04 10:00:00") for i in range(400)])
    posts = posts.withColumn("text", F.udf(counted).asNondeterministic()("text"))
    assert topic_sentiment(posts).first().posts == 400
    assert read.value <= 2 * 400


def test_without_labels_of_both_kinds_there_is_no_result(spark):
    assert topic_sentiment(_posts(spark, [])).count() == 0
    assert topic_sentiment(_posts(spark, [("fine 👍", ["A"], "2026-05-04 10:00:00")] * 9)).count() == 0


def test_reports_without_places_and_with_repeated_rule_names(spark):
    nowhere = spark.createDataFrame([("1", None, None)], "id string, longitude double, latitude double")
    assert geo_clusters(nowhere).count() == 0
    rules = [TopicRule(0, "A", (), ("a",)), TopicRule(1, "B", (), ("b",)), TopicRule(2, "A", (), ("aa",))]
    pairs = topic_cooccurrence(_posts(spark, [("a b", ["A", "B"], "")]), rules).collect()
    assert [tuple(r) for r in pairs] == [("A", "B", 1)]
