"""Property tests: many random cases per Spark job, checked in plain Python."""

from __future__ import annotations

import string
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from model import normalize
from postlens.functions.text import normalize_address
from postlens.operators.geocode import update_cache
from postlens.operators.joins import attach_by_key
from postlens.operators.topics import topics_expression
from postlens.sinks.retention import rolling_windows
from postlens.sources.settings import TopicRule

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up vocabulary: product-like words, punctuation, accents and scripts.
WORDS = ["nimbus", "Nimbus", "NIMBUS", "sql", "ferro sql", "ferrosql", "tidal", "quartz", "é", "ß", "Ø", "İ", "🚀", "мир", " ", "-", "!!"]
text_strategy = st.lists(st.sampled_from(WORDS), max_size=8).map(" ".join)
keyword_strategy = st.sampled_from(["nimbus", "sql", "ferro sql", "tidal", "Nimbus", "", "quartz db"])


@SLOW
@given(
    texts=st.lists(text_strategy, min_size=1, max_size=40),
    rules=st.lists(st.lists(keyword_strategy, max_size=3), min_size=1, max_size=6),
    shuffle=st.randoms(use_true_random=False),
)
def test_tags_are_distinct_ordered_and_exact(spark, texts, rules, shuffle):
    topic_rules = [TopicRule(i * 3, f"R{i}", (), tuple(kws)) for i, kws in enumerate(rules)]
    shuffled = list(topic_rules)
    shuffle.shuffle(shuffled)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(topics_expression(F.lower("text"), shuffled)).collect()]
    for text, tags in zip(texts, got):
        low = text.lower()
        want = [r.name for r in topic_rules if any(k in low for k in r.keywords)]
        assert tags == want


@SLOW
@given(st.lists(st.text(alphabet=string.ascii_letters + string.punctuation + " áéíóúñüçßæœøłÅÉ-İМосква🚀", max_size=20), min_size=1, max_size=40))
def test_normalized_keys_match_the_rule(spark, locations):
    df = spark.createDataFrame([(x,) for x in locations], "loc string")
    got = [r[0] for r in df.select(normalize_address(F.col("loc"))).collect()]
    assert got == [normalize(x) for x in locations]


reply_strategy = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(min_value=0, max_value=3),
    st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False)),
    st.floats(min_value=-5, max_value=5, allow_nan=False),
    st.booleans(),
)


@SLOW
@given(st.lists(reply_strategy, max_size=30))
def test_cache_upsert_keeps_newest_and_is_idempotent(spark, replies):
    cache = spark.createDataFrame([("a", 1.0, 1.0), ("z", 2.0, 2.0)], "address_key string, lon double, lat double")
    base = datetime(2026, 5, 4)
    rows = [(k, base + timedelta(hours=h), lon, None if lon is None else lat, ok) for k, h, lon, lat, ok in replies]
    schema = "address_key string, requested_at timestamp_ntz, lon double, lat double, cacheable boolean"
    df = spark.createDataFrame(rows, schema)
    once = update_cache(cache, df)
    got = {r[0]: (r[1], r[2]) for r in once.collect()}
    want = {"a": (1.0, 1.0), "z": (2.0, 2.0)}
    latest = {}
    for k, at, lon, lat, ok in rows:
        if not ok:
            continue
        negative = lon is None or lat is None
        rank = (at, negative, -(lon or 0.0), -(lat or 0.0))
        if k not in latest or rank > latest[k][0]:
            latest[k] = (rank, (None, None) if negative else (lon, lat))
    want.update({k: v for k, (_, v) in latest.items()})
    assert got == want
    assert {r[0]: (r[1], r[2]) for r in update_cache(once, df).collect()} == got


@SLOW
@given(st.lists(st.integers(min_value=-500, max_value=60), min_size=1, max_size=50))
def test_retention_windows_nest(spark, minutes_before):
    from postlens.schemas import POST_SCHEMA

    as_of = 1778112000000
    rows = []
    for i, m in enumerate(minutes_before):
        ts = as_of + m * 60000
        rows.append((str(i), [], "t", "Otros", 0, 0, 0, 0, "u", 0, 0, False, False, None, None, None, False, None, str(ts), "d"))
    posts = spark.createDataFrame(rows, POST_SCHEMA)
    stores = [("2h", 120), ("4h", 240), ("6h", 360)]
    members = {}
    for r in rolling_windows(posts, stores, as_of).collect():
        members.setdefault(r["sink_name"], set()).add(r["id"])
    two, four, six = (members.get(n, set()) for n in ("2h", "4h", "6h"))
    assert two <= four <= six
    for i, m in enumerate(minutes_before):
        assert (str(i) in two) == (m >= -120)


@SLOW
@given(
    st.lists(st.one_of(st.none(), st.sampled_from(["hot", "warm", "k1", "k2", "k3"])), min_size=1, max_size=60),
    st.sampled_from([1e-9, 0.05, 0.5, 2.0]),
)
def test_skew_safe_join_keeps_every_row(spark, keys, share):
    left = spark.createDataFrame(list(enumerate(keys)), "n int, key string")
    per_key = (
        left.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("value", F.upper("key"))
    )
    got = sorted((r["n"], r["value"]) for r in attach_by_key(left, "key", per_key, ["n"], hot_share=share).collect())
    assert got == [(i, None if k is None else k.upper()) for i, k in enumerate(keys)]
