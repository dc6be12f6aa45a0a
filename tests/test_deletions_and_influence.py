"""Delete notices and influence in the retweet network. All posts and accounts are made up for the tests."""

from __future__ import annotations

import tempfile
from collections import Counter
from threading import Barrier

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from postlens.operators.influence import author_influence
from postlens.operators.parse import deleted_post_ids, rejected_messages
from postlens.plans import jobs, streams
from postlens.plans.inputs import inputs_for
from postlens.sinks import deletions
from postlens.sinks.deletions import deleted_posts, note_deleted, remove_deleted, removal_report, without_deleted
from postlens.sinks.snapshots import current_snapshot
from postlens.sinks.stores import fan_out, read_store_rows, sinks_from_rows, store_path
from test_edge_cases import messages, post


def _notice(post_id) -> dict:
    return {"delete": {"status": {"id": post_id}}}


def test_ids_that_notices_name(spark):
    rows = [_notice(5), _notice("0017"), _notice(5), _notice(10**30), _notice(1.5), _notice(-3), _notice(None), _notice([7]), {"limit": {"track": 9}}]
    rows += ['{"delete": {"status": {"id": 8}}', post(delete={"status": {"id": 9}})]
    found = deleted_post_ids(rejected_messages(messages(spark, rows)))
    assert sorted(r.id for r in found.collect()) == sorted(["5", "0017", str(10**30)])


def _stores(spark, sinks, root) -> dict:
    return {s.name: Counter(tuple(map(str, r)) for r in read_store_rows(spark, s, root).drop("day").collect()) for s in sinks if s.supported}


def test_deleted_posts_leave_every_store_and_stay_out(spark):
    inp, root = inputs_for(spark, data_dir("sf0.001")), tempfile.mkdtemp(prefix="postlens-deletes-")
    sinks, rows = sinks_from_rows(inp.sinks), inp.enriched
    ids = [r.id for r in rows.select("id").distinct().orderBy("id").limit(20).collect()]
    fan_out(spark, rows, sinks, 0, root)
    before = _stores(spark, sinks, root)
    note_deleted(rejected_messages(messages(spark, [_notice(int(i)) for i in [*ids, 42, ids[0]]])), root, 0)
    changed = remove_deleted(spark, sinks, root)
    assert set(changed) == set(before)
    after = _stores(spark, sinks, root)
    assert after == {name: Counter({r: n for r, n in found.items() if r[0] not in ids}) for name, found in before.items()}

    report = {r.id: r.rows_removed for r in removal_report(rows, deleted_posts(spark, root)).collect()}
    counts = Counter(r.id for r in rows.select("id").collect())
    assert report == {"42": 0, **{i: counts[i] for i in ids}}

    # Again nothing changes; a post that arrives after its notice stays out.
    snapshots = [current_snapshot(spark, f"{store_path(root, s)}/_retained") for s in sinks if s.supported]
    assert remove_deleted(spark, sinks, root) == []
    assert snapshots == [current_snapshot(spark, f"{store_path(root, s)}/_retained") for s in sinks if s.supported]
    fan_out(spark, without_deleted(rows, deleted_posts(spark, root)).where(F.col("id").isin(ids)), sinks, 1, root)
    assert _stores(spark, sinks, root) == after


def test_stores_are_rewritten_at_the_same_time(spark, monkeypatch):
    inp, root = inputs_for(spark, data_dir("sf0.001")), tempfile.mkdtemp(prefix="postlens-deletes-")
    sinks = [s for s in sinks_from_rows(inp.sinks) if s.supported]
    fan_out(spark, inp.enriched, sinks, 0, root)
    note_deleted(rejected_messages(messages(spark, [_notice(int(inp.enriched.first().id))])), root, 0)
    together = Barrier(len(sinks), timeout=120)
    monkeypatch.setattr(deletions, "purge_store", lambda *_: together.wait())
    assert remove_deleted(spark, sinks, root) == [s.name for s in sinks]


def test_stream_honours_notices(spark):
    """Notices of the stream's own log, with the ids of posts that are in it."""
    folder, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="postlens-deletes-")
    spark_tables = ["topic_rules", "topic_rules_next", "sink_registry", "geocode_cache", "gazetteer", "geocoder_responses"]
    for name in spark_tables:
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{work}/{name}.parquet")
    log = [post(id=i) for i in range(1, 9)]
    log = [_notice(3), *log[:4], _notice(2), *log[4:], post(id=2), _notice(7), _notice(99)]
    messages(spark, log).coalesce(1).write.parquet(f"{work}/post_messages.parquet")
    stored = streams.enrich_posts_stream(spark, work, honour_deletes=True)
    assert {r.id for r in stored.select("id").distinct().collect()} == {"1", "4", "5", "6", "8"}
    assert {r.id: r.rows_removed for r in jobs.apply_delete_notices(spark, work).collect()} == {"2": 2, "3": 1, "7": 1, "99": 0}


def _dense(posts: list[tuple[str, str | None]]) -> dict[str, float]:
    links = Counter((a, b) for a, b in posts if b and a != b)
    names = sorted({a for a, _ in posts} | {b for _, b in links})
    matrix = np.zeros((len(names), len(names)))
    for (a, b), n in links.items():
        matrix[names.index(b), names.index(a)] = n
    out = matrix.sum(axis=0)
    matrix = np.where(out > 0, matrix / np.maximum(out, 1), 1 / len(names))
    solved = np.linalg.solve(np.eye(len(names)) - 0.85 * matrix, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, solved))


def _influence(spark, posts) -> dict[str, float]:
    return {r.user_name: r.influence for r in author_influence(spark.createDataFrame(posts, "user_name string, retweeted_user string")).collect()}


def test_influence_equals_the_dense_solution(spark):
    pick = np.random.default_rng(3)
    random = [(f"u{a}", f"u{b}") for a, b in zip(pick.integers(0, 80, 500), pick.zipf(1.6, 500) % 120)]
    hot = [("bot", f"u{i % 50}") for i in range(400)] + [("u1", "bot"), ("bot", "bot"), ("quiet", None), ("blank", "")]
    ring = [(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)]
    for posts in (random + hot + ring, ring, [("a", None)], [("a", "a"), ("b", "c")]):
        found, expected = _influence(spark, posts), _dense(posts)
        assert set(found) == set(expected)
        assert max(abs(found[name] / expected[name] - 1) for name in expected) < 1e-3
        assert abs(sum(found.values()) - 1) < 1e-9
    assert _influence(spark, []) == {}
