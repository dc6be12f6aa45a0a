"""Streaming jobs: stream equals batch, restarts and replays add nothing."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from datetime import timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from model import Model
from postlens.plans.inputs import inputs_for
from postlens.schemas import POST_COLUMNS
from postlens.sinks.stores import read_store_rows, sinks_from_rows
from postlens.sources.messages import read_post_messages_stream
from postlens.streaming.dedupe import first_arrivals, valid_message_ids
from postlens.streaming.pipeline import StreamSettings, start_enrich_stream


def _split_log(spark, folder: str, parts: int) -> list[str]:
    """Write the log as `parts` files in arrival order, each in its own folder."""
    staging = tempfile.mkdtemp(prefix="postlens-log-")
    log = spark.read.parquet(f"{folder}/post_messages.parquet")
    arrival = Window.orderBy("kafka_ts", "kafka_partition", "kafka_offset")
    ordered = log.withColumn("part", F.ntile(parts).over(arrival))
    paths = []
    for i in range(1, parts + 1):
        path = f"{staging}/part-{i}"
        ordered.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths: list[str], into: str, upto: int) -> None:
    """Expose the first `upto` log files in the stream's input folder."""
    os.makedirs(into, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                target = f"{into}/{i:03d}-{name}"
                if not os.path.exists(target):
                    os.link(f"{path}/{name}", target)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def _post_tuple(r):
    return tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in POST_COLUMNS)


def test_enrich_stream_with_restart_equals_batch(spark, folder):
    model = Model(folder)
    paths = _split_log(spark, folder, 3)
    work = tempfile.mkdtemp(prefix="postlens-stream-")
    incoming = f"{work}/incoming"
    inp = inputs_for(spark, folder)
    sinks = sinks_from_rows(inp.sinks)
    settings = StreamSettings(inp.rules, inp.phrase_words, sinks, inp.gazetteer, f"{work}/root")

    def run():
        stream = read_post_messages_stream(spark, incoming, max_files_per_trigger=1)
        start_enrich_stream(spark, stream, settings, inp.cache, f"{work}/ckpt", available_now=True).awaitTermination()

    _feed(paths, incoming, 2)
    run()
    run()  # a restart with nothing new adds nothing
    _feed(paths, incoming, 3)
    run()
    want = Counter(_post_tuple(r) for r in model.rows)
    for sink in sinks:
        if not sink.supported:
            continue
        got = Counter(_post_tuple(r) for r in read_store_rows(spark, sink, f"{work}/root").collect())
        assert got == want, sink.name
    quarantined = spark.read.parquet(f"{work}/root/quarantine").count()
    assert quarantined + len(model.rows) == len(model.messages)
    cache = spark.read.parquet(f"{work}/root/geocode_cache/delta")
    assert cache.count() == cache.select("address_key").distinct().count()


def test_dedupe_stream_keeps_first_arrival(spark, folder):
    model = Model(folder)
    first = {}
    for m in sorted(model.messages, key=lambda m: (m["kafka_ts"], m["kafka_partition"], m["kafka_offset"])):
        if model.reasons[(m["kafka_partition"], m["kafka_offset"])] is None:
            pid = str(json.loads(m["value"])["id"])
            first.setdefault(pid, (m["kafka_partition"], m["kafka_offset"]))
    paths = _split_log(spark, folder, 3)
    work = tempfile.mkdtemp(prefix="postlens-dedupe-")
    incoming = f"{work}/incoming"

    def run():
        stream = read_post_messages_stream(spark, incoming, max_files_per_trigger=1)
        q = (
            first_arrivals(valid_message_ids(stream))
            .writeStream.format("parquet")
            .option("path", f"{work}/out")
            .option("checkpointLocation", f"{work}/ckpt")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    _feed(paths, incoming, 1)
    run()
    _feed(paths, incoming, 3)
    run()
    got = {r["id"]: (r["kafka_partition"], r["kafka_offset"]) for r in spark.read.parquet(f"{work}/out").collect()}
    assert spark.read.parquet(f"{work}/out").count() == len(got)
    assert got == first


def test_running_counts_match_batch(spark, folder):
    from postlens.plans import streams

    model = Model(folder)
    want = Counter()
    for r in model.rows:
        for t in r["topics"]:
            want[t] += 1
    got = {r["topic"]: r["messages"] for r in streams.topic_counts_running_stream(spark, folder).collect()}
    names = {r["name"] for r in model.rules}
    assert set(got) == names
    assert got == {n: want.get(n, 0) for n in names}


def test_cache_replay_resolves_nothing_again(spark, folder):
    from postlens.streaming.geocode import IncrementalCache

    inp = inputs_for(spark, folder)
    asked = spark.sparkContext.accumulator(0)

    # Made-up online geocoder that knows no address; it counts its calls.
    def fetch(key):
        asked.add(1)
        return '{"status": "ZERO_RESULTS", "results": []}'

    cache = IncrementalCache(spark, tempfile.mkdtemp(prefix="postlens-cache-") + "/c")
    cache.initialize(inp.cache)
    first = cache.update(inp.valid_posts, inp.gazetteer, 0, fetch).count()
    calls = asked.value
    assert calls > 0
    again = cache.update(inp.valid_posts, inp.gazetteer, 0, fetch).count()
    assert asked.value == calls and again == first
    cache.update(inp.valid_posts, inp.gazetteer, 1, fetch)
    assert asked.value == calls
    final = cache.final()
    assert final.count() == final.select("address_key").distinct().count()


def test_watermarked_counts_finalize_complete_hours(spark, folder):
    from postlens.plans import streams

    model = Model(folder)
    counts = Counter()
    latest = 0
    for r in model.rows:
        ts = int(r["timestamp"])
        latest = max(latest, ts)
        for t in r["topics"]:
            counts[(ts // 3600000 * 3600000, t)] += 1
    got = {}
    for r in streams.topic_counts_watermarked_stream(spark, folder).collect():
        start = int(r["hour_start"].replace(tzinfo=timezone.utc).timestamp() * 1000)
        got[(start, r["topic"])] = r["posts"]
    watermark = latest - 2 * 3600000
    # One micro-batch holds the whole log, so nothing is late; every hour
    # that ends before the final watermark is emitted with its full count.
    expected = {k: n for k, n in counts.items() if k[0] + 3600000 <= watermark}
    assert {k: v for k, v in got.items() if k in expected} == expected
    assert set(got) <= set(counts)


def test_relay_stream_forwards_tracked_messages_once(spark, folder):
    from postlens.plans import jobs
    from postlens.streaming.publish import start_relay_stream

    inp = inputs_for(spark, folder)
    paths = _split_log(spark, folder, 2)
    work = tempfile.mkdtemp(prefix="postlens-relay-")
    incoming = f"{work}/incoming"

    def run():
        stream = read_post_messages_stream(spark, incoming, max_files_per_trigger=1)
        start_relay_stream(stream, inp.phrase_words, f"{work}/ckpt", path=f"{work}/out", available_now=True).awaitTermination()

    _feed(paths, incoming, 1)
    run()
    _feed(paths, incoming, 2)
    run()
    run()
    got = Counter(tuple(r) for r in spark.read.parquet(f"{work}/out").select("kafka_partition", "kafka_offset", "value").collect())
    want = Counter(tuple(r) for r in jobs.publish_tracked_posts(spark, folder).collect())
    assert got == want


def test_log_stream_restart_neither_skips_nor_repeats(spark, folder):
    from postlens.streaming.publish import start_relay_stream

    paths = _split_log(spark, folder, 3)
    work = tempfile.mkdtemp(prefix="postlens-copy-")
    incoming = f"{work}/incoming"

    def run():
        stream = read_post_messages_stream(spark, incoming, max_files_per_trigger=1)
        start_relay_stream(stream, None, f"{work}/ckpt", path=f"{work}/out", available_now=True).awaitTermination()

    for upto in (1, 2, 2, 3):
        _feed(paths, incoming, upto)
        run()
    got = Counter(tuple(r) for r in spark.read.parquet(f"{work}/out").select("kafka_partition", "kafka_offset", "value").collect())
    log = spark.read.parquet(f"{folder}/post_messages.parquet").select("kafka_partition", "kafka_offset", "value")
    assert got == Counter(tuple(r) for r in log.collect())
