"""Inputs that change or come in odd shapes: growing logs, folders of files, many rules, strict JSON.

All posts and places below are made up for the tests.
"""

from __future__ import annotations

import json
import os
import shutil
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from postlens.operators.analytics import approx_distinct_authors_per_topic
from postlens.operators.archive import current_posts
from postlens.operators.geocode import extract_geocodes, import_cache
from postlens.operators.parse import conform_posts
from postlens.operators.topics import keyword_hit_counts, phrase_words, topics_expression, tracked_expression
from postlens.plans import inputs, jobs, streams
from postlens.plans.inputs import Inputs
from postlens.schemas import GAZETTEER_SCHEMA, POST_COLUMNS
from postlens.sinks.retention import expire_stores, rolling_windows
from postlens.sinks.stores import Sink, read_store_rows
from postlens.sources.settings import TopicRule
from postlens.streaming import geocode
from postlens.streaming.counts import watermarked_hourly_counts
from postlens.streaming.pipeline import StreamSettings, process_batch
from test_edge_cases import RULES, messages, post


@pytest.fixture(scope="module")
def copied():
    """A private copy of the smallest tables, with the log as a folder of two files."""
    source, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="postlens-tables-")
    for name in os.listdir(source):
        if name not in ("post_messages.parquet", "documents.parquet", "pages.parquet"):
            shutil.copy(f"{source}/{name}", f"{folder}/{name}")
    return source, folder


def _write_log(spark, source, folder, condition, mode):
    log = spark.read.parquet(f"{source}/post_messages.parquet").where(condition)
    log.repartition(2).write.mode(mode).parquet(f"{folder}/post_messages.parquet")


def test_jobs_see_messages_that_were_appended_in_the_same_session(spark, copied):
    source, folder = copied
    _write_log(spark, source, folder, "kafka_partition < 5", "overwrite")
    names = ["conform_posts", "resolve_text", "enrich_posts_batch", "archive_upsert_by_id", "topic_counts_hourly"]
    first = {n: getattr(jobs, n)(spark, folder).count() for n in names}
    _write_log(spark, source, folder, "kafka_partition >= 5", "append")
    for name in names:
        grown = getattr(jobs, name)(spark, folder)
        assert grown.count() == getattr(jobs, name)(spark, source).count() > first[name], name


def test_streams_read_a_log_stored_as_a_folder(spark, copied):
    source, folder = copied
    _write_log(spark, source, folder, "true", "overwrite")
    for job in (streams.topic_counts_running_stream, streams.dedupe_stream_by_id, streams.geocode_incremental):
        one, many = (Counter(map(str, job(spark, f).collect())) for f in (source, folder))
        assert one == many and one, job.__name__
    stores = Counter(r.sink_name for r in streams.enrich_posts_stream(spark, folder).select("sink_name").collect())
    assert set(stores.values()) == {jobs.enrich_posts_batch(spark, source).count()}


def test_current_posts_need_no_located_copy_of_the_log(spark, monkeypatch):
    source, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="postlens-tables-")
    for name in ("topic_rules", "geocode_cache", "gazetteer"):
        shutil.copy(f"{source}/{name}.parquet", folder)
    log = [post(id=10**18 + i % 20, retweet_count=i) for i in range(50)]
    messages(spark, log).write.parquet(f"{folder}/post_messages.parquet")
    inp = Inputs(spark, folder)
    expected = current_posts(inp.locate_posts())
    monkeypatch.setattr(Inputs, "enriched", None)
    columns = [c for c in expected.columns if c != "ts_ms"]
    rows = Counter(map(str, inp.current.select(columns).collect()))
    assert rows == Counter(map(str, expected.select(columns).collect())) and rows.total() == 20


def test_current_posts_are_stored_without_ordering_them_by_day(spark, monkeypatch):
    source, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="postlens-tables-")
    for name in ("topic_rules", "geocode_cache", "gazetteer"):
        shutil.copy(f"{source}/{name}.parquet", folder)
    messages(spark, [post(id=10**18 + i % 20) for i in range(50)]).write.parquet(f"{folder}/post_messages.parquet")
    monkeypatch.setattr(inputs, "write_by_day", None)
    rows = Inputs(spark, folder).current.select("id", "ts_ms", "timestamp", "day", "date").collect()
    assert len({r.id for r in rows}) == len(rows) == 20
    assert all(r.ts_ms == int(r.timestamp) and str(r.day) == r.date[:10] for r in rows)


def test_estimates_of_few_authors_are_exact(spark):
    """The registers of an estimate are one value, so a group of any size has a row of a few columns."""
    rows = [([f"t{n}"], f"author{n}x{i}") for n in range(50, 250, 10) for i in range(n)]
    posts = spark.createDataFrame(rows, "topics array<string>, user_name string")
    found = {r.topic: r.authors for r in approx_distinct_authors_per_topic(posts).collect()}
    assert found == {f"t{n}": n for n in range(50, 250, 10)}


def test_thousands_of_keywords_and_phrases(spark):
    rules = [TopicRule(i, f"t{i}", (f"p{i}x q{i}",), (f"key{i}x",), ((f"p{i}x", f"q{i}"),)) for i in range(12_000)]
    posts = spark.createDataFrame([("has KEY7x and key11999x",), ("q5 then p5x",), ("none",)], "text string")
    tokens = F.split(F.lower("text"), " ")
    found = posts.select(topics_expression(F.lower("text"), rules), tracked_expression(tokens, phrase_words(rules))).collect()
    assert [tuple(r) for r in found] == [(["t7", "t11999"], False), ([], True), ([], False)]
    counts = keyword_hit_counts(posts, rules, spark)
    assert counts.count() == 12_000 and counts.agg(F.sum("posts")).first()[0] == 2


def _user(**changes):
    return post()["user"] | changes


STRICT_CASES = [
    (json.dumps(post()) + " and more", "not_json"),
    (json.dumps(post()) + json.dumps(post()), "not_json"),
    (json.dumps(post()).replace('"', "'"), "not_json"),
    (post(source=5), "missing_field"),
    (post(source={"a": 1}), "missing_field"),
    (post(text=True), "missing_field"),
    (post(user=_user(screen_name=7)), "missing_field"),
    (post(id="12\n"), "missing_field"),
    (post(timestamp_ms="1704067207999\n"), "bad_timestamp"),
    (post(user=_user(followers_count=int("9" * 41))), "out_of_range"),
    (post(user=_user(followers_count=1.5)), "missing_field"),
    (post(extended_tweet="plain text"), None),
    (post(retweeted_status="plain text"), None),
    (post(), None),
]


def test_strict_json(spark):
    found = conform_posts(messages(spark, [p for p, _ in STRICT_CASES])).orderBy("kafka_offset").collect()
    assert [r.reason for r in found] == [reason for _, reason in STRICT_CASES]


def test_cache_values_and_replies_are_strict_too(spark):
    dump = [("a", "[1.0, 2.0] x"), ("b", '["NaN", 2.0]'), ("c", "[1, 2.5]"), ("d", "[1.0, 2.0, 3.0]"), ("e", None)]
    cache = {r.address_key: (r.lon, r.lat) for r in import_cache(spark.createDataFrame(dump, "key string, value string")).collect()}
    assert cache == {"c": (1.0, 2.5), "a": (None, None), "b": (None, None), "d": (None, None), "e": (None, None)}
    body = '{"status": "OK", "results": [{"geometry": {"location": {"lat": 1.0, "lng": 2.0}}}]}'
    replies = spark.createDataFrame([("a", body), ("b", body + "<html>")], "address_key string, body string")
    found = extract_geocodes(replies.withColumn("requested_at", F.lit(None).cast("timestamp_ntz"))).collect()
    assert {r.address_key: (r.cacheable, r.lon) for r in found} == {"a": (True, 2.0), "b": (False, None)}


def _settings(spark, root):
    gazetteer = spark.createDataFrame([("known town", 1.0, 2.0)], GAZETTEER_SCHEMA)
    sinks = [Sink("docs", "mongo"), Sink("recent", "mongo", time_minutes=60)]
    return StreamSettings(RULES, phrase_words(RULES), sinks, gazetteer, root)


def test_batches_without_new_addresses_and_compaction(spark, monkeypatch):
    monkeypatch.setattr(geocode, "COMPACT_AFTER", 2)
    root = tempfile.mkdtemp(prefix="postlens-stream-")
    settings, cache = _settings(spark, root), geocode.IncrementalCache(spark, f"{root}/cache")
    cache.initialize(spark.createDataFrame([("old", 3.0, 4.0)], GAZETTEER_SCHEMA))
    places = [None, "Known Town", None, "Old", "Known Town", "Nowhere"]
    for batch, place in enumerate(places):
        for _ in range(2):  # the second run is a replay
            rows = messages(spark, [post(user=_user(location=place))])
            process_batch(spark, rows, batch, settings, cache)
    located = Counter((r.longitude, r.latitude) for r in read_store_rows(spark, settings.sinks[0], root).collect())
    assert located == {(None, None): 3, (1.0, 2.0): 2, (3.0, 4.0): 1}
    final = sorted((r.address_key, r.lon, r.resolved_here) for r in cache.final().collect())
    assert final == [("known town", 1.0, True), ("nowhere", None, True), ("old", 3.0, False)]


def test_purging_the_stores_that_the_stream_fills(spark):
    root, hour, start = tempfile.mkdtemp(prefix="postlens-stream-"), 3_600_000, 1_704_067_200_000
    settings, cache = _settings(spark, root), geocode.IncrementalCache(spark, f"{root}/cache")
    cache.initialize(spark.createDataFrame([], GAZETTEER_SCHEMA))

    def receive(batch, hours):
        rows = messages(spark, [post(id=100 * batch + i, timestamp_ms=str(start + h * hour)) for i, h in enumerate(hours)])
        process_batch(spark, rows, batch, settings, cache)

    docs, recent = settings.sinks
    receive(0, [0, 1, 2, 3])
    report = expire_stores(spark, settings.sinks, root, start + 3 * hour).collect()
    assert [(r.name, r.kept, r.removed) for r in report] == [("recent", 2, 2)]
    receive(0, [0, 1, 2, 3])
    receive(1, [2, 3, 4])
    assert (read_store_rows(spark, recent, root).count(), read_store_rows(spark, docs, root).count()) == (5, 7)
    expire_stores(spark, settings.sinks, root, start + 4 * hour)
    expected = rolling_windows(read_store_rows(spark, docs, root), [("recent", 60)], start + 4 * hour)
    kept = read_store_rows(spark, recent, root).select(*POST_COLUMNS)
    assert Counter(map(str, kept.collect())) == Counter(map(str, expected.select(*POST_COLUMNS).collect())) != Counter()


def test_one_wrong_clock_does_not_drop_later_posts(spark):
    start = 1_704_067_200_000
    folder = tempfile.mkdtemp(prefix="postlens-clock-")
    hours = [[0], ["2100"], [0, 1], [5], [5], [0, 5], [9], [9], [9]]
    for i, own in enumerate(hours):
        payloads = [post(id=i * 10 + k, timestamp_ms=str(4_102_444_800_000 if h == "2100" else start + h * 3_600_000)) for k, h in enumerate(own)]
        latest = max(h for batch in hours[: i + 1] for h in batch if h != "2100")
        arrived = F.timestamp_add("HOUR", F.lit(latest), F.expr("timestamp_ntz'2024-01-01 00:00:00'"))
        rows = messages(spark, payloads).withColumn("kafka_ts", arrived)
        rows.coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    query = (
        watermarked_hourly_counts(stream, RULES[:1]).writeStream.format("memory").queryName("clock")
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    found = {r.hour_start.hour: r.posts for r in spark.table("clock").collect()}
    # Three posts of hour 0 (one with the wrong clock) and one of hour 1; the post of hour 0 that comes at 5 is too late.
    assert {h: n for h, n in found.items() if h < 5} == {0: 3, 1: 1}


def test_posts_that_arrive_once_are_not_moved_to_find_the_current_ones(spark):
    """Made-up rows: ids 0 to 89 arrive once, 90 to 99 twice, and two rows have no id."""
    rows = spark.range(0, 112, numPartitions=3).select(
        F.when(F.col("id") < 110, F.when(F.col("id") < 100, F.col("id")).otherwise(F.col("id") - 10).cast("string")).alias("id"),
        F.lit(datetime(2026, 5, 4)).alias("kafka_ts"), F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"),
        F.spark_partition_id().alias("task"),
    ).localCheckpoint()
    found = current_posts(rows).select("*", F.spark_partition_id().alias("now")).collect()
    assert {r.id: r.kafka_offset for r in found} == {None: 111, **{str(i): i if i < 90 else i + 10 for i in range(100)}}
    assert len(found) == 101
    assert all(r.now == r.task for r in found if r.id and int(r.id) < 90)
