"""Edge cases of every operator on small hand-made rows.

All posts, places, hosts and credentials below are made up for the tests.
"""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postlens.functions.text import is_blank, normalize_address
from postlens.operators.enrich import flatten_valid, post_rows, tagged_posts, valid_posts
from postlens.operators.geocode import extract_geocodes, import_cache, locate, update_cache
from postlens.operators.joins import attach_by_key
from postlens.operators.parse import conform_posts, parse_posts
from postlens.schemas import MESSAGE_SCHEMA
from postlens.sinks.retention import rolling_windows
from postlens.sinks.snapshots import current_snapshot, publish_snapshot, read_snapshot
from postlens.sinks.stores import Sink, document_store_uri, fan_out, read_store_rows
from postlens.sources.settings import TopicRule

BASE = {
    "id": 1100000000000000001,
    "text": "Postgres or MySQL?",
    "source": "App for Android",
    "retweet_count": 2,
    "favorite_count": 3,
    "entities": {"hashtags": [{"text": "db"}], "user_mentions": []},
    "user": {
        "screen_name": "user_1",
        "followers_count": 10,
        "friends_count": 20,
        "verified": False,
        "geo_enabled": False,
        "location": None,
    },
    "coordinates": None,
    "place": None,
    "lang": "en",
    "timestamp_ms": "1704067207999",
}

RULES = [
    TopicRule(0, "MySQL", ("MySQL",), ("mysql",)),
    TopicRule(1, "PostgreSQL", ("PostgreSQL", "Postgres"), ("postgres",)),
    TopicRule(2, "Capital", ("Capital",), ("MySQL",)),
    TopicRule(3, "NoKeywords", ("Nothing",), ()),
    TopicRule(4, "SQLite", ("SQLite",), ("sqlite",)),
]


def post(**changes):
    d = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        if v is _DROP:
            d.pop(k, None)
        else:
            d[k] = v
    return d


_DROP = object()


def messages(spark, payloads):
    rows = [
        (0, i, datetime(2024, 1, 1, 0, 0, i % 60), p if isinstance(p, str) else json.dumps(p))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def reasons(spark, payloads):
    got = conform_posts(messages(spark, payloads)).orderBy("kafka_offset").collect()
    return [r["reason"] for r in got]


def test_reasons(spark):
    user_no_followers = post()
    user_no_followers["user"]["followers_count"] = 3_000_000_000
    wrong_container = post(user="not an object")
    quoted_flag = post()
    quoted_flag["user"]["verified"] = "true"
    payloads = [
        "",
        "null",
        "[1, 2]",
        '{"id": 1, "text": "trunc',
        {"delete": {"status": {"id": 1}}, "timestamp_ms": "1704067207999"},
        post(timestamp_ms="x"),
        post(timestamp_ms="1704067207999000000"),
        post(timestamp_ms=_DROP),
        user_no_followers,
        post(user=_DROP),
        post(lang=None),
        post(id="1100000000000000002"),
        post(id=1.5),
        wrong_container,
        post(retweet_count=None),
        post(source=_DROP),
        post(retweet_count="5"),
        post(favorite_count=2.5),
        post(favorite_count=10**30),
        quoted_flag,
    ]
    assert reasons(spark, payloads) == [
        "not_json",
        "not_json",
        "not_json",
        "not_json",
        "not_post",
        "bad_timestamp",
        "bad_timestamp",
        "bad_timestamp",
        "out_of_range",
        "missing_field",
        None,
        None,
        "missing_field",
        "missing_field",
        "missing_field",
        "missing_field",
        "missing_field",
        "missing_field",
        "out_of_range",
        "missing_field",
    ]


def test_parse_kinds_and_exact_ids(spark):
    rows = parse_posts(messages(spark, ["", {"limit": {"track": 1}}, post()])).orderBy("kafka_offset").collect()
    assert [r["kind"] for r in rows] == ["invalid_json", "notice", "post"]
    assert rows[2]["post_id"] == "1100000000000000001"
    assert rows[2]["timestamp_ms"] == "1704067207999"


def _enrich(spark, payloads, rules=RULES):
    flat = valid_posts(messages(spark, payloads))
    return tagged_posts(flat, rules, [["mysql"]]).orderBy("kafka_offset").collect()


def test_text_resolution(spark):
    own = post(extended_tweet={"full_text": "own ext"}, retweeted_status={"extended_tweet": {"full_text": "rt ext"}})
    rt = post(retweeted_status={"text": "unused", "extended_tweet": {"full_text": "rt ext"}})
    rt_short = post(retweeted_status={"text": "unused"})
    null_ext = post(extended_tweet=None)
    rows = _enrich(spark, [own, rt, rt_short, null_ext])
    assert [r["text"] for r in rows] == ["own ext", "rt ext", BASE["text"], BASE["text"]]


def test_topics_sources_and_flags(spark):
    cases = [
        post(text="SQLite or MYSQL", source="iPhone ANDROID"),
        post(text="nothing here", source="web client", possibly_sensitive=True),
        post(text="postgres", source='<a href="/x">Web Client</a>', possibly_sensitive=None),
        post(text="Postgres or MySQL?", source="App for iPhone", possibly_sensitive=False),
    ]
    rows = _enrich(spark, cases)
    assert [r["topics"] for r in rows] == [["MySQL", "SQLite"], [], ["PostgreSQL"], ["MySQL", "PostgreSQL"]]
    assert [r["source"] for r in rows] == ["Android", "Otros", "Web Client", "iPhone"]
    assert [r["sensitive"] for r in rows] == [False, True, False, False]
    assert [r["hashtags_count"] for r in rows] == [1, 1, 1, 1]


def test_empty_keyword_matches_and_rule_order_is_stable(spark):
    rules = [TopicRule(5, "Late", (), ("sql",)), TopicRule(1, "Always", (), ("",))]
    rows = _enrich(spark, [post(text="SQL here")], rules)
    assert rows[0]["topics"] == ["Always", "Late"]


def test_date_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        rows = _enrich(spark, [post(timestamp_ms="1711852200999"), post()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["date"] for r in rows] == ["2024-03-31 02:30:00", "2024-01-01 00:00:07"]


def test_normalize_addresses(spark):
    cases = ["Almería, España!", "Saint-Denis", "A - B", "Straße", "Москва", "  ", "...", "Łódź Øresund"]
    df = spark.createDataFrame([(c,) for c in cases], "loc string")
    rows = df.select(normalize_address(F.col("loc")).alias("k")).select("k", is_blank(F.col("k")).alias("b")).collect()
    assert [r["k"] for r in rows] == ["almeria espana", "saintdenis", "a  b", "strasse", "москва", "  ", "", "lodz oresund"]
    assert [r["b"] for r in rows] == [False, False, False, False, False, True, True, False]


def test_import_cache_values(spark):
    dump = spark.createDataFrame(
        [("a", "[-2.5, 36.75]"), ("b", "[None, None]"), ("c", "None"), ("d", "[0.0, 0.0]"), ("e", "[1, 2, 3]"), ("f", "")],
        "key string, value string",
    )
    got = {r["address_key"]: (r["lon"], r["lat"]) for r in import_cache(dump).collect()}
    assert got == {"a": (-2.5, 36.75), "b": (None, None), "c": (None, None), "d": (0.0, 0.0), "e": (None, None), "f": (None, None)}


def test_extract_geocodes(spark):
    def loc(lat, lng):
        return {"geometry": {"location": {"lat": lat, "lng": lng}}}

    bodies = [
        json.dumps({"status": "OK", "results": [loc(1.0, 2.0), loc(3.0, 4.0)]}),
        json.dumps({"status": "ZERO_RESULTS", "results": []}),
        "<html>error</html>",
        json.dumps({"status": "OK", "results": []}),
        "",
        '{"status": "OK", "res',
    ]
    df = spark.createDataFrame(
        [("k", datetime(2026, 5, 4, 0, 0, i), b) for i, b in enumerate(bodies)],
        "address_key string, requested_at timestamp_ntz, body string",
    )
    rows = extract_geocodes(df).orderBy("requested_at").collect()
    assert [(r["lon"], r["lat"], r["cacheable"]) for r in rows] == [
        (2.0, 1.0, True),
        (None, None, True),
        (None, None, False),
        (None, None, True),
        (None, None, False),
        (None, None, False),
    ]


def test_update_cache_newest_wins_and_is_idempotent(spark):
    cache = spark.createDataFrame([("a", 1.0, 1.0), ("b", 5.0, 5.0)], "address_key string, lon double, lat double")
    replies = spark.createDataFrame(
        [
            ("a", datetime(2026, 5, 4, 1), 2.0, 2.0, True),
            ("a", datetime(2026, 5, 4, 2), None, None, True),
            ("c", datetime(2026, 5, 4, 1), 3.0, 3.0, True),
            ("c", datetime(2026, 5, 4, 1), 1.0, 9.0, True),
            ("d", datetime(2026, 5, 4, 1), 3.0, 3.0, True),
            ("d", datetime(2026, 5, 4, 1), None, None, True),
            ("b", datetime(2026, 5, 4, 3), None, None, False),
        ],
        "address_key string, requested_at timestamp_ntz, lon double, lat double, cacheable boolean",
    )
    once = update_cache(cache, replies)
    got = {r["address_key"]: (r["lon"], r["lat"]) for r in once.collect()}
    assert got == {"a": (None, None), "b": (5.0, 5.0), "c": (1.0, 9.0), "d": (None, None)}
    twice = {r["address_key"]: (r["lon"], r["lat"]) for r in update_cache(once, replies).collect()}
    assert twice == got


def test_locations_and_zero_points(spark):
    cache = spark.createDataFrame(
        [("zero town", 0.0, 0.0), ("side town", 0.0, 5.0), ("nowhere", None, None), ("  ", 1.0, 1.0)],
        "address_key string, lon double, lat double",
    )
    gazetteer = spark.createDataFrame([("almeria", -2.5, 36.75)], "address_key string, lon double, lat double")
    box = {"bounding_box": {"coordinates": [[[1.0, 2.0], [1.0, 3.0], [2.0, 3.0], [2.0, 2.0]]]}}

    def with_location(loc, **kw):
        p = post(**kw)
        p["user"]["location"] = loc
        return p

    payloads = [
        with_location("Zero Town", coordinates={"coordinates": [0.0, 0.0]}),
        with_location("Zero Town", place=box),
        with_location("Zero Town"),
        with_location("Side Town!"),
        with_location("Nowhere"),
        with_location("Almería"),
        with_location("   "),
        with_location(None),
        with_location("Unknown Place"),
        with_location("x", place={"bounding_box": None}),
    ]
    flat = tagged_posts(valid_posts(messages(spark, payloads)), RULES, [])
    rows = locate(flat, cache, gazetteer).orderBy("kafka_offset").collect()
    assert [r["location"] for r in rows] == [
        [0.0, 0.0],
        [1.0, 2.0],
        None,
        [0.0, 5.0],
        None,
        [-2.5, 36.75],
        None,
        None,
        None,
        None,
    ]
    assert [r["method"] for r in rows] == [
        "point", "place", "none", "profile", "none", "profile", "none", "none", "none", "none",
    ]
    assert [r["longitude"] for r in rows][:2] == [0.0, 1.0]
    assert post_rows(locate(flat, cache, gazetteer)).columns[13] == "location"


@pytest.mark.parametrize("share", [1e-9, 0.3, 2.0])
def test_attach_by_key_keeps_rows(spark, share):
    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else ("k%d" % (i % 7) if i % 2 else None)) for i in range(300)],
        "n int, key string",
    )
    per_key = left.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    per_key = per_key.withColumn("value", F.concat(F.lit("v-"), F.col("key")))
    got = attach_by_key(left, "key", per_key, ["n"], hot_share=share).collect()
    assert len(got) == 300
    for r in got:
        assert r["value"] == (None if r["key"] is None else "v-" + r["key"])


def test_rolling_windows_boundaries(spark):
    as_of = 1778112000000
    stamps = [as_of - 120 * 60000, as_of - 120 * 60000 - 1, as_of + 5000, as_of - 300 * 60000]
    rows = [post(timestamp_ms=str(t)) for t in stamps]
    flat = tagged_posts(valid_posts(messages(spark, rows)), RULES, [])
    enriched = locate(flat, spark.createDataFrame([], "address_key string, lon double, lat double"),
                      spark.createDataFrame([], "address_key string, lon double, lat double"))
    got = rolling_windows(enriched, [("2h", 120), ("6h", 360)], as_of).collect()
    members = {}
    for r in got:
        members.setdefault(r["sink_name"], set()).add(int(r["timestamp"]))
    assert members["2h"] == {stamps[0], stamps[2]}
    assert members["6h"] == set(stamps)


def test_snapshot_store_swaps_pointer(spark):
    store = tempfile.mkdtemp(prefix="postlens-store-") + "/s"
    first = publish_snapshot(spark, store, spark.range(5))
    assert current_snapshot(spark, store).endswith(first.split("/")[-1])
    publish_snapshot(spark, store, spark.range(2))
    assert read_snapshot(spark, store).count() == 2


def test_fan_out_skips_unsupported_and_replays_idempotently(spark):
    root = tempfile.mkdtemp(prefix="postlens-fanout-")
    flat = tagged_posts(valid_posts(messages(spark, [post(), post()])), RULES, [])
    empty_geo = spark.createDataFrame([], "address_key string, lon double, lat double")
    rows = locate(flat, empty_geo, empty_geo)
    sinks = [Sink("docs", "mongo", uri="docs.example.invalid:27017/", database_name="db", collection="c"),
             Sink("files", "parquet", path="archive/posts"),
             Sink("kv", "redis", host="kv.example.invalid")]
    report = {r["name"]: (r["written"], r["rows_sent"]) for r in fan_out(spark, rows, sinks, 7, root).collect()}
    assert report == {"docs": (True, 2), "files": (True, 2), "kv": (False, 0)}
    fan_out(spark, rows, sinks, 7, root)
    assert read_store_rows(spark, sinks[0], root).count() == 2
    empty = fan_out(spark, rows.where(F.lit(False)), sinks, 8, root).collect()
    assert {r["name"]: r["rows_sent"] for r in empty} == {"docs": 0, "files": 0, "kv": 0}


def test_document_store_uri_escapes_secrets(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("POSTLENS_MONGO_USER", "writer")
    monkeypatch.setenv("POSTLENS_MONGO_PASSWORD", "p@ss:word/1")
    sink = Sink("docs", "mongo", uri="docs.example.invalid:27017/", database_name="posts_2h", collection="coll")
    uri = document_store_uri(sink)
    assert uri == "mongodb://writer:p%40ss%3Aword%2F1@docs.example.invalid:27017/posts_2h?authSource=posts_2h"
    assert "p@ss" not in repr(sink)


def test_flatten_keeps_requested_columns(spark):
    from postlens.operators.parse import parse_messages

    parsed = parse_messages(messages(spark, [post()]))
    cols = flatten_valid(parsed, keep=("reason",)).columns
    assert "reason" in cols and "text" in cols


def test_online_geocoder_replies_feed_the_cache(spark):
    from postlens.operators.geocode import geocode_online

    # Made-up geocoder: one known town, one unknown address, one failure.
    def fetch(key):
        if key == "villa test":
            return json.dumps({"status": "OK", "results": [{"geometry": {"location": {"lat": 40.5, "lng": -3.25}}}]})
        if key == "nowhere":
            return json.dumps({"status": "ZERO_RESULTS", "results": []})
        return None

    misses = spark.createDataFrame([("villa test",), ("nowhere",), ("flaky",), ("villa test",)], "address_key string")
    replies = geocode_online(misses, fetch, partitions=2)
    cache = spark.createDataFrame([], "address_key string, lon double, lat double")
    got = {r["address_key"]: (r["lon"], r["lat"]) for r in update_cache(cache, extract_geocodes(replies)).collect()}
    assert got == {"villa test": (-3.25, 40.5), "nowhere": (None, None)}


def test_search_index_options_key_documents_by_id(monkeypatch):
    from postlens.sinks.stores import search_index_options

    # Made-up credentials for the test.
    monkeypatch.setenv("POSTLENS_ES_USER", "indexer")
    monkeypatch.setenv("POSTLENS_ES_PASSWORD", "not-a-real-secret")
    sink = Sink("archive_search", "elasticsearch", host="search-1.example.invalid", port="9200",
                index_name="post_map", doc_type="_doc")
    opts = search_index_options(sink)
    assert opts["es.mapping.id"] == "id"
    assert opts["es.resource"] == "post_map/_doc"
    assert opts["es.port"] == "9200" and opts["es.nodes"] == "search-1.example.invalid"
    assert opts["es.net.http.auth.user"] == "indexer"
    assert "not-a-real-secret" not in repr(sink)


def test_post_schema_check(spark):
    from postlens.operators.enrich import check_post_schema
    from postlens.schemas import POST_COLUMNS

    empty_geo = spark.createDataFrame([], "address_key string, lon double, lat double")
    rows = locate(tagged_posts(valid_posts(messages(spark, [post()])), RULES, []), empty_geo, empty_geo)
    assert check_post_schema(rows) is rows
    broken = rows.withColumn("followers", F.col("followers").cast("bigint"))
    with pytest.raises(ValueError):
        check_post_schema(broken)
    assert rows.select(*POST_COLUMNS).columns == POST_COLUMNS
