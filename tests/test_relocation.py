"""Stored posts follow what geocoder replies say about their address."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from postlens.operators.geocode import extract_geocodes, update_cache
from postlens.plans.inputs import inputs_for
from postlens.schemas import POST_COLUMNS
from postlens.sinks.day_store import day_folders, read_days, replace_days
from postlens.sinks.relocation import relocate_posts


def _rows(frame) -> dict[str, tuple]:
    return {r.id: tuple(map(str, r)) for r in frame.select("id", *POST_COLUMNS, "profile_key").collect()}


def test_only_posts_of_changed_addresses_move(spark):
    inp, store = inputs_for(spark, data_dir("sf0.01")), tempfile.mkdtemp(prefix="postlens-days-")
    posts = inp.current.select(*POST_COLUMNS, "profile_key")
    replace_days(spark, store, posts)
    before = _rows(read_days(spark, store))
    assert before == _rows(posts)

    replies = extract_geocodes(inp.table("geocoder_responses"))
    asked = {r.address_key for r in replies.where("cacheable").collect()}
    known = {r.address_key: (r.lon, r.lat) for r in update_cache(inp.cache, replies).collect()}
    place = {k: None if None in known[k] or known[k] == (0, 0) else known[k] for k in asked}
    expected, days = {}, set()
    for r in posts.collect():
        old = None if r.longitude is None else (r.longitude, r.latitude)
        if r.profile_key in asked and place[r.profile_key] != old:
            expected[r.id] = (*(old or (None, None)), *(place[r.profile_key] or (None, None)))
            days.add(r.date[:10])
    assert expected

    folders = day_folders(spark, store)
    moved = {r.id: tuple(r)[1:] for r in relocate_posts(spark, store, inp.cache, replies).collect()}
    assert moved == expected
    assert {day for day, folder in day_folders(spark, store).items() if folders[day] != folder} == days
    after = read_days(spark, store)
    assert {r.id: (r.longitude, r.latitude) for r in after.where(F.col("id").isin(list(expected))).collect()} == {i: m[2:] for i, m in expected.items()}
    assert after.where(~F.col("location").eqNullSafe(F.when(F.col("longitude").isNotNull(), F.array("longitude", "latitude")))).isEmpty()
    place_columns = {POST_COLUMNS.index(c) + 1 for c in ("location", "longitude", "latitude")}
    rest = lambda row: [v for i, v in enumerate(row) if i not in place_columns]
    now = _rows(after)
    assert now.keys() == before.keys()
    assert all(now[i] == row if i not in expected else rest(now[i]) == rest(row) for i, row in before.items())

    folders = day_folders(spark, store)
    assert relocate_posts(spark, store, inp.cache, replies.orderBy("requested_at")).count() == 0
    assert day_folders(spark, store) == folders


def test_one_changed_day_leaves_the_others(spark):
    inp, store = inputs_for(spark, data_dir("sf0.001")), tempfile.mkdtemp(prefix="postlens-days-")
    posts = inp.current.select(*POST_COLUMNS, "profile_key").where("profile_key IS NOT NULL")
    replace_days(spark, store, posts)
    first, folders = posts.orderBy("date").first(), day_folders(spark, store)
    made_up = [(first.profile_key, 12.5, -7.25)]
    cache = spark.createDataFrame(made_up, "address_key string, lon double, lat double")
    body = '{"status": "OK", "results": [{"geometry": {"location": {"lat": -7.25, "lng": 12.5}}}]}'
    reply = spark.createDataFrame([(first.profile_key, body)], "address_key string, body string")
    replies = extract_geocodes(reply.withColumn("requested_at", F.lit("2026-05-08").cast("timestamp_ntz")))
    days = {r.date[:10] for r in posts.where(F.col("profile_key") == first.profile_key).collect()}
    assert relocate_posts(spark, store, cache, replies).count() > 0
    now = day_folders(spark, store)
    assert {day for day in now if now[day] != folders[day]} == days
    assert read_days(spark, store).count() == posts.count()
    assert read_days(spark, store, ["1999-01-01"]).count() == 0
