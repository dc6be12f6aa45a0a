"""Rule reviews, bursts and filled locations against plain loops over the same posts."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from conftest import data_dir
from postlens.plans import jobs
from postlens.plans.inputs import inputs_for


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    return folder, jobs.archive_upsert_by_id(spark, folder).collect()


def _tags(text, rules):
    return {r.name for r in rules if any(k in text.lower() for k in r.keywords)}


def test_rule_changes(spark, case):
    folder, posts = case
    inp = inputs_for(spark, folder)
    expected, before, after = set(), Counter(), Counter()
    for p in posts:
        old, new = _tags(p.text, inp.rules), _tags(p.text, inp.next_rules)
        expected |= {(p.id, t, "gained") for t in new - old} | {(p.id, t, "lost") for t in old - new}
        before.update(old)
        after.update(new)
    found = [tuple(r) for r in jobs.keyword_rule_changes(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    counts = {r.topic: (r.posts_before, r.posts_after) for r in jobs.keyword_rule_counts(spark, folder).collect()}
    assert counts == {t: (before[t], after[t]) for t in before | after}


def test_keyword_suggestions(spark, case):
    folder, posts = case
    words = [set(re.findall(r"[^\W_]+", p.text.lower())) for p in posts]
    if not all(p.text.isascii() for p in posts):
        words = [set(r.words) for r in _tokens(spark, folder, posts)]
    expected = []
    for rule in inputs_for(spark, folder).rules:
        admitted = [any(set(w) <= own for w in rule.topic_words if w) for own in words]
        missed = [a and not any(k in p.text.lower() for k in rule.keywords) for a, p in zip(admitted, posts)]
        total, others = sum(missed), len(posts) - sum(admitted)
        inside, outside = Counter(), Counter()
        for own, m, a in zip(words, missed, admitted):
            (inside if m else outside if not a else Counter()).update(own)
        scores = {w: Fraction(n, total) - (Fraction(outside[w], others) if others else 0) for w, n in inside.items()}
        best = sorted((-s, w.encode(), w) for w, s in scores.items() if s > 0)[:10]
        expected += [(rule.rule_order, rule.name, i + 1, w, inside[w], pytest.approx(float(-s))) for i, (s, _, w) in enumerate(best)]
    found = sorted(tuple(r) for r in jobs.keyword_suggestions(spark, folder).collect())
    assert found == sorted(expected, key=lambda r: (r[0], r[1], r[2]))


def _tokens(spark, folder, posts):
    """The words as Spark splits them, in the order of `posts`."""
    from postlens.functions.text import tokens
    from pyspark.sql import functions as F

    rows = {r.id: r for r in jobs.archive_upsert_by_id(spark, folder).select("id", tokens(F.col("text")).alias("words")).collect()}
    return [rows[p.id] for p in posts]


def test_missing_locations_come_from_the_nearest_post(spark, case):
    folder, posts = case
    located = defaultdict(list)
    for p in posts:
        if p.longitude is not None and p.latitude is not None:
            located[p.user_name].append((int(p.timestamp), int(p.id), p))
    expected = {}
    for p in posts:
        if p.location is None and located[p.user_name]:
            ts, _, near = min(located[p.user_name], key=lambda x: (abs(x[0] - int(p.timestamp)), x[0], x[1]))
            expected[p.id] = (near.id, near.longitude, near.latitude, abs(ts - int(p.timestamp)))
    assert {r.id: tuple(r)[1:] for r in jobs.fill_missing_locations(spark, folder).collect()} == expected


def test_profile_accuracy(spark, case):
    folder, _ = case
    inp = inputs_for(spark, folder)
    cache = {r.address_key: (r.lon, r.lat) for r in inp.cache.collect()}
    places = {r.address_key: (r.lon, r.lat) for r in inp.gazetteer.collect()}
    far = defaultdict(list)
    for p in inp.current.where("method = 'point'").collect():
        place = cache.get(p.address_key, places.get(p.address_key)) if p.address_key and p.address_key.strip() else None
        if not place or None in place or place == (0, 0) or len(p.point) < 2 or None in p.point[:2]:
            continue
        if abs(p.point[0]) <= 180 and abs(p.point[1]) <= 90:
            (a, b), (c, d) = (tuple(map(math.radians, x)) for x in (p.point[:2], place))
            h = math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2
            far[p.address_key].append(2 * 6371.0 * math.asin(min(1, math.sqrt(h))))
    expected = {k: (len(v), pytest.approx(statistics.median(v), abs=1e-6)) for k, v in far.items()}
    found = {r.address_key: (r.posts, r.median_km) for r in jobs.profile_location_accuracy(spark, folder).collect()}
    assert found == expected and found


def test_bursts(spark, case):
    folder, _ = case
    counts = {(r.topic, r.hour_start): r.posts for r in jobs.topic_counts_hourly(spark, folder).collect()}
    first, expected = min(h for _, h in counts), []
    for (topic, hour), n in counts.items():
        past = [counts.get((topic, h), 0) for t, h in counts if t == topic and 0 < (hour - h).total_seconds() <= 86_400]
        total, squares = sum(past), sum(x * x for x in past)
        above = 24 * n - total
        if (hour - first).total_seconds() >= 86_400 and above > 0 and above**2 > 9 * (24 * squares - total**2):
            expected.append((hour, topic, n, pytest.approx(total / 24)))
    found = [tuple(r) for r in jobs.topic_burst_alerts(spark, folder).collect()]
    assert sorted(found) == sorted(expected, key=lambda r: r[:2])
