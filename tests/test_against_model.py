"""Spark jobs compared row for row with the plain-Python model on real tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timezone

import pytest

from conftest import data_dir
from model import Model
from postlens.plans import jobs
from postlens.schemas import POST_COLUMNS

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = data_dir(request.param)
    return folder, Model(folder)


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _post_tuple(r):
    out = []
    for c in POST_COLUMNS:
        v = r[c]
        if isinstance(v, list):
            v = tuple(v)
        out.append(v)
    return tuple(out)


def test_conform_reasons(spark, case):
    folder, model = case
    got = {(r["kafka_partition"], r["kafka_offset"]): r["reason"] for r in jobs.conform_posts(spark, folder).collect()}
    assert got == model.reasons


def test_enriched_rows(spark, case):
    folder, model = case
    got = Counter(_post_tuple(r) for r in jobs.enrich_posts_batch(spark, folder).collect())
    want = Counter(_post_tuple(r) for r in model.rows)
    assert got == want


def test_rejected_plus_posts_is_everything(spark, case):
    folder, model = case
    rejected = jobs.rejected_messages(spark, folder).count()
    posts = jobs.enrich_posts_batch(spark, folder).count()
    assert rejected + posts == len(model.messages)


def test_location_methods(spark, case):
    folder, model = case
    got = {(r[0], r[1]): r[3] for r in _rows(jobs.resolve_location(spark, folder), ["kafka_partition", "kafka_offset", "location", "method"])}
    want = {r["_key"]: r["_method"] for r in model.rows}
    assert got == want


def test_filter_tracked(spark, case):
    folder, model = case
    got = {(r[0], r[1]) for r in _rows(jobs.filter_tracked(spark, folder), ["kafka_partition", "kafka_offset"])}
    want = {r["_key"] for r in model.rows if r["_tracked"]}
    assert got == want


def test_current_posts(spark, case):
    folder, model = case
    got = Counter(_post_tuple(r) for r in jobs.archive_upsert_by_id(spark, folder).collect())
    want = Counter(_post_tuple(r) for r in model.current())
    assert got == want


def test_top_posts_per_topic(spark, case):
    folder, model = case
    by_topic = {}
    for r in model.current():
        for t in r["topics"]:
            by_topic.setdefault(t, []).append(r)
    want = set()
    for t, rows in by_topic.items():
        rows.sort(key=lambda r: (-r["retweet_count"], int(r["id"])))
        for i, r in enumerate(rows[:10]):
            want.add((t, i + 1, r["id"], r["retweet_count"]))
    got = set(_rows(jobs.top_posts_per_topic(spark, folder), ["topic", "rank", "id", "retweet_count"]))
    assert got == want


def test_author_sessions(spark, case):
    folder, model = case
    per_user = {}
    for r in model.current():
        per_user.setdefault(r["user_name"], []).append(int(r["timestamp"]))
    want = set()
    for user, times in per_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > 30 * 60000:
                want.add((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.add((user, start, prev, n))
    got = set()
    for r in jobs.author_sessions(spark, folder).collect():
        s = int(r["session_start"].replace(tzinfo=timezone.utc).timestamp() * 1000)
        e = int(r["session_end"].replace(tzinfo=timezone.utc).timestamp() * 1000)
        got.add((r["user_name"], s, e, r["posts"]))
    assert got == want


def test_keyword_hit_counts(spark, case):
    folder, model = case
    current = model.current()
    want = set()
    for rule in model.rules:
        for k in dict.fromkeys(rule["keywords"] or []):
            want.add((rule["rule_order"], rule["name"], k, sum(1 for r in current if k in r["text"].lower())))
    got = set(_rows(jobs.keyword_hit_counts(spark, folder), ["rule_order", "name", "keyword", "posts"]))
    assert got == want


def test_topic_cooccurrence(spark, case):
    folder, model = case
    order = {r["name"]: r["rule_order"] for r in model.rules}
    want = Counter()
    for r in model.current():
        ts = r["topics"]
        for i in range(len(ts)):
            for j in range(i + 1, len(ts)):
                a, b = sorted([ts[i], ts[j]], key=lambda n: order[n])
                want[(a, b)] += 1
    got = {(r[0], r[1]): r[2] for r in _rows(jobs.topic_cooccurrence(spark, folder), ["topic_a", "topic_b", "posts"])}
    assert got == dict(want)


def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def test_nearest_place_brute_force(spark, case):
    folder, model = case
    places = sorted(model.gazetteer.items())
    want = {}
    for r in model.current():
        if r["_method"] in ("point", "place") and r["longitude"] is not None:
            best = min((_haversine(r["longitude"], r["latitude"], lon, lat), k) for k, (lon, lat) in places)
            want[r["id"]] = best
    got = {r["id"]: (r["distance_km"], r["address_key"]) for r in jobs.nearest_place_reverse_geocode(spark, folder).collect()}
    assert set(got) == set(want)
    for i, (d, k) in want.items():
        assert got[i][1] == k
        assert got[i][0] == pytest.approx(d, rel=1e-9, abs=1e-9)


def test_publish_tracked_posts(spark, case):
    import json as _json

    from model import text_of, tokens

    folder, model = case
    want = set()
    for m in model.messages:
        try:
            d = _json.loads(m["value"])
        except ValueError:
            continue
        if not isinstance(d, dict) or text_of(d) is None or not isinstance(text_of(d), str):
            continue
        toks = set(tokens(text_of(d)))
        if any(all(w in toks for w in ws) for ws in model.phrases):
            want.add((m["kafka_partition"], m["kafka_offset"], m["value"]))
    got = set(_rows(jobs.publish_tracked_posts(spark, folder), ["kafka_partition", "kafka_offset", "value"]))
    assert got == want


def test_author_latest_profile(spark, case):
    folder, model = case
    by_user = {}
    for r in model.rows:
        by_user.setdefault(r["user_name"], []).append(r)
    want = {}
    for user, rows in by_user.items():
        latest = max(rows, key=lambda r: (int(r["timestamp"]), r["_arrival"]))
        times = [int(r["timestamp"]) for r in rows]
        want[user] = (latest["followers"], latest["friends"], latest["verified"], latest["geo_enabled"],
                      len({r["id"] for r in rows}), min(times), max(times))
    def to_ms(t):
        return int(t.replace(tzinfo=timezone.utc).timestamp() * 1000)

    got = {}
    for r in jobs.author_latest_profile(spark, folder).collect():
        got[r["user_name"]] = (r["followers"], r["friends"], r["verified"], r["geo_enabled"], r["posts"],
                               to_ms(r["first_seen"]), to_ms(r["last_seen"]))
    assert got == want


def test_approximate_reports_within_bounds(spark, case):
    folder, model = case
    current = model.current()
    authors, followers = {}, {}
    for r in current:
        for t in r["topics"]:
            authors.setdefault(t, set()).add(r["user_name"])
            followers.setdefault(t, []).append(r["followers"])
    got = {r["topic"]: r["authors"] for r in jobs.approx_distinct_authors_per_topic(spark, folder).collect()}
    assert set(got) == set(authors)
    for t, names in authors.items():
        assert abs(got[t] - len(names)) <= 0.05 * len(names)
    for r in jobs.approx_follower_quantiles_per_topic(spark, folder).collect():
        values = sorted(followers[r["topic"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_topic_leaderboard_rolling(spark, case):
    folder, model = case
    as_of = 1778112000000
    from model import table

    stores = [(s["name"], s["time_minutes"]) for s in table(folder, "sink_registry") if s["time_minutes"] is not None]
    names = list(dict.fromkeys(r["name"] for r in model.rules))
    want = set()
    for store, minutes in stores:
        counts = {n: sum(1 for r in model.current() if n in r["topics"] and int(r["timestamp"]) >= as_of - minutes * 60000)
                  for n in names}
        distinct = sorted(set(counts.values()), reverse=True)
        for n, c in counts.items():
            want.add((store, n, c, distinct.index(c) + 1))
    got = set(_rows(jobs.topic_leaderboard_rolling(spark, folder), ["sink_name", "topic", "posts", "rank"]))
    assert got == want


def _utc(ms):
    from datetime import datetime as _dt

    return _dt.fromtimestamp(ms / 1000, tz=timezone.utc).replace(tzinfo=None)


def _per_topic(rows):
    for r in rows:
        for t in r["topics"]:
            yield t, r


def test_topic_reports(spark, case):
    folder, model = case
    cur = model.current()
    lang = Counter((t, r["lang"]) for t, r in _per_topic(cur))
    assert Counter({(a, b): c for a, b, c in _rows(jobs.language_mix_per_topic(spark, folder), ["topic", "lang", "posts"])}) == lang

    posts = Counter(t for t, _ in _per_topic(cur))
    sens = Counter(t for t, r in _per_topic(cur) if r["sensitive"])
    got = {r["topic"]: (r["posts"], r["sensitive_posts"], r["share"]) for r in jobs.sensitive_share_per_topic(spark, folder).collect()}
    assert got == {t: (n, sens[t], sens[t] / n) for t, n in posts.items()}

    day = {}
    for t, r in _per_topic(cur):
        k = (r["date"][:10], t)
        p, rt, fv = day.get(k, (0, 0, 0))
        day[k] = (p + 1, rt + r["retweet_count"], fv + r["favorite_count"])
    got = {(r["day"], r["topic"]): (r["posts"], r["retweets"], r["favorites"], r["avg_retweets"])
           for r in jobs.engagement_by_topic_day(spark, folder).collect()}
    assert got == {k: (p, rt, fv, rt / p) for k, (p, rt, fv) in day.items()}

    src = Counter((t, r["source"]) for t, r in _per_topic(cur))
    got = {(r["topic"], r["source"]): (r["posts"], r["share"]) for r in jobs.source_share_by_topic(spark, folder).collect()}
    assert set(got) == set(src)
    for k, n in src.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / posts[k[0]])

    hourly = Counter((_utc(int(r["timestamp"]) // 3600000 * 3600000), t) for t, r in _per_topic(cur))
    got = {(r["hour_start"], r["topic"]): r["posts"] for r in jobs.topic_counts_hourly(spark, folder).collect()}
    assert got == dict(hourly)

    sliding = Counter()
    for t, r in _per_topic(cur):
        ts = int(r["timestamp"])
        start = ts // 600000 * 600000
        for i in range(6):
            sliding[(start - i * 600000, t)] += 1
    got = {(r["window_start"], r["topic"]): (r["window_end"], r["posts"]) for r in jobs.topic_trend_sliding(spark, folder).collect()}
    assert got == {(_utc(s), t): (_utc(s + 3600000), n) for (s, t), n in sliding.items()}

    methods = Counter(r["_method"] for r in cur)
    got = {r["method"]: r["posts"] for r in jobs.location_method_counts(spark, folder).collect()}
    assert got == {m: methods.get(m, 0) for m in ("point", "place", "profile", "none")}

    feed = {(r["id"], t): (r["longitude"], r["latitude"], r["source"], r["date"]) for t, r in _per_topic(cur) if r["location"]}
    got = {(r["id"], r["topic"]): (r["longitude"], r["latitude"], r["source"], r["date"]) for r in jobs.map_points_feed(spark, folder).collect()}
    assert got == feed

    view = {r["id"]: (r["longitude"], r["latitude"], tuple(r["topics"])) for r in cur
            if r["location"] and -10 <= r["longitude"] <= 30 and 35 <= r["latitude"] <= 60}
    got = {r["id"]: (r["longitude"], r["latitude"], tuple(r["topics"])) for r in jobs.viewport_posts(spark, folder).collect()}
    assert got == view

    grid = Counter((math.floor(r["longitude"]), math.floor(r["latitude"]), t) for t, r in _per_topic(cur) if r["location"])
    got = {(a, b, c): n for a, b, c, n in _rows(jobs.grid_heatmap(spark, folder), ["cell_lon", "cell_lat", "topic", "posts"])}
    assert got == dict(grid)

    audit = Counter((r["_tracked"], bool(r["topics"])) for r in cur)
    got = {(a, b): n for a, b, n in _rows(jobs.tracked_vs_tagged_audit(spark, folder), ["tracked", "tagged", "posts"])}
    assert got == dict(audit)


def test_geocode_jobs(spark, case):
    import json as _json

    from model import blank, normalize, table

    folder, model = case
    valid = model.rows
    locs = {}
    for m in table(folder, "post_messages"):
        if model.reasons[(m["kafka_partition"], m["kafka_offset"])] is None:
            loc = _json.loads(m["value"])["user"].get("location")
            if isinstance(loc, str):
                locs[loc] = (normalize(loc), blank(normalize(loc)))
    got = {r["location"]: (r["address_key"], r["blank"]) for r in jobs.normalize_addresses(spark, folder).collect()}
    assert got == locs

    lookups = {r["_key"]: (r["_address_key"], r["_address_key"] in model.cache if r["_address_key"] is not None else False)
               for r in valid}
    got = {(r[0], r[1]): (r[2], r[3]) for r in _rows(jobs.lookup_locations(spark, folder), ["kafka_partition", "kafka_offset", "address_key", "hit"])}
    assert got == lookups

    profile_only = [r for r in valid if r["_method"] in ("profile", "none") and r["_geo"] is not None]
    misses = Counter(r["_address_key"] for r in profile_only if r["_address_key"] not in model.cache)
    got = {r["address_key"]: r["posts"] for r in jobs.cache_misses(spark, folder).collect()}
    assert got == dict(misses)
    got = {r["address_key"]: (r["found"], r["lon"], r["lat"]) for r in jobs.geocode_addresses(spark, folder).collect()}
    assert got == {k: ((k in model.gazetteer),) + model.gazetteer.get(k, (None, None)) for k in misses}

    zero = {r["_key"]: r["_geo"] for r in profile_only}
    got = {(r[0], r[1]): (r[2], r[3]) for r in _rows(jobs.reject_zero_point(spark, folder), ["kafka_partition", "kafka_offset", "geo_lon", "geo_lat"])}
    assert got == zero


def test_store_jobs(spark, case):
    folder, model = case
    from model import table

    rows = model.rows
    sinks = table(folder, "sink_registry")
    got = {r["name"]: r["documents"] for r in jobs.write_search_index(spark, folder).collect()}
    assert got == {s["name"]: len({r["id"] for r in rows}) for s in sinks if s["engine"] == "elasticsearch"}
    got = {r["name"]: r["rows_written"] for r in jobs.write_document_store(spark, folder).collect()}
    assert got == {s["name"]: len(rows) for s in sinks if s["engine"] == "mongo"}
    got = {r["name"]: (r["engine"], r["written"], r["rows_sent"]) for r in jobs.fan_out_sinks(spark, folder).collect()}
    supported = ("elasticsearch", "mongo", "parquet")
    assert got == {s["name"]: (s["engine"], s["engine"] in supported, len(rows) if s["engine"] in supported else 0) for s in sinks}
    got = {r["day"]: r["rows"] for r in jobs.write_time_partitioned(spark, folder).collect()}
    assert got == dict(Counter(r["date"][:10] for r in rows))

    as_of = 1778112000000
    windows = {s["name"]: s["time_minutes"] for s in sinks if s["time_minutes"] is not None}
    inside = {n: sum(1 for r in rows if int(r["timestamp"]) >= as_of - m * 60000) for n, m in windows.items()}
    got = Counter(r["sink_name"] for r in jobs.rolling_windows(spark, folder).collect())
    assert dict(got) == {n: c for n, c in inside.items() if c}
    got = {r["name"]: (r["time_minutes"], r["kept"], r["removed"]) for r in jobs.expire_rolling_stores(spark, folder).collect()}
    assert got == {n: (m, inside[n], len(rows) - inside[n]) for n, m in windows.items()}

    located = Counter(_post_tuple(r) for r in rows if r["location"] is not None)
    assert Counter(_post_tuple(r) for r in jobs.located_posts(spark, folder).collect()) == located
    got = {(r[0], r[1]): (r[2], r[3]) for r in _rows(jobs.split_point(spark, folder), ["kafka_partition", "kafka_offset", "longitude", "latitude"])}
    assert got == {r["_key"]: (r["longitude"], r["latitude"]) for r in rows}


def test_approx_top_locations_exact(spark, case):
    from model import blank

    folder, model = case
    counts = Counter(r["_address_key"] for r in model.rows if r["_address_key"] is not None and not blank(r["_address_key"]))
    total = sum(counts.values())
    got = {r["address_key"]: r["posts"] for r in jobs.approx_top_locations(spark, folder).collect()}
    assert len(got) <= 20
    for k, n in counts.items():
        if n > 0.01 * total:
            assert k in got
    for k, n in got.items():
        assert abs(n - counts[k]) <= 0.001 * total
        assert counts[k] >= 0.005 * total


def test_geocode_cache_hit_rate(spark, case):
    folder, model = case
    lookups = [r for r in model.rows if r["_method"] in ("profile", "none") and r["_geo"] is not None]
    hits = [r for r in lookups if r["_address_key"] in model.cache]
    negative = [r for r in hits if None in model.cache[r["_address_key"]]]
    row = jobs.geocode_cache_hit_rate(spark, folder).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["lookups"], r["distinct_keys"], r["hits"], r["negative_hits"]) == (
        len(lookups),
        len({x["_address_key"] for x in lookups}),
        len(hits),
        len(negative),
    )
    assert r["hit_rate"] == pytest.approx(len(hits) / len(lookups))


def test_geo_clusters_assign_posts_to_nearest_centre(spark, case):
    folder, model = case
    points = [(r["longitude"], r["latitude"]) for r in model.current() if r["location"] is not None and r["longitude"] is not None]

    def unit(lon, lat):
        lam, phi = math.radians(lon), math.radians(lat)
        return (math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi))

    clusters = jobs.geo_clusters_kmeans(spark, folder).collect()
    assert 0 < len(clusters) <= 20
    assert sum(c["posts"] for c in clusters) == len(points)
    centres = {c["cluster"]: unit(c["center_lon"], c["center_lat"]) for c in clusters}
    sizes = Counter()
    for lon, lat in points:
        p = unit(lon, lat)
        sizes[min(centres, key=lambda k: sum((a - b) ** 2 for a, b in zip(p, centres[k])))] += 1
    # Lloyd's iterations have converged when re-assigning every post to its
    # nearest reported centre reproduces the cluster sizes.
    moved = sum(abs(sizes[c["cluster"]] - c["posts"]) for c in clusters)
    assert moved <= 0.02 * len(points)


def test_merges_in_parts_equal_merge_at_once(spark, case):
    import tempfile as _tempfile

    from pyspark.sql import functions as F

    from postlens.plans.inputs import inputs_for
    from postlens.sinks.archive import (
        author_profiles,
        compact_author_table,
        compact_keyed_archive,
        merge_author_table,
        merge_keyed_archive,
        read_author_table,
        read_keyed_archive,
    )
    from postlens.sinks.snapshots import read_snapshot

    folder, model = case
    inp = inputs_for(spark, folder)
    valid, enriched = inp.valid_posts, inp.enriched
    cut = sorted(r["_arrival"][0] for r in model.rows)[len(model.rows) // 2]

    def rows(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    work = _tempfile.mkdtemp(prefix="postlens-merge-")
    merge_author_table(spark, f"{work}/a1", valid)
    merge_author_table(spark, f"{work}/a2", valid.where(F.col("kafka_ts") < F.lit(cut)))
    compact_author_table(spark, f"{work}/a2")
    merge_author_table(spark, f"{work}/a2", valid.where(F.col("kafka_ts") >= F.lit(cut)))
    merge_author_table(spark, f"{work}/a2", valid)  # replay
    once = author_profiles(read_author_table(spark, f"{work}/a1"))
    parts = author_profiles(read_author_table(spark, f"{work}/a2"))
    assert rows(once) == rows(parts)

    merge_keyed_archive(spark, f"{work}/k1", enriched)
    merge_keyed_archive(spark, f"{work}/k2", enriched.where(F.col("kafka_ts") < F.lit(cut)))
    merge_keyed_archive(spark, f"{work}/k2", enriched.where(F.col("kafka_ts") >= F.lit(cut)))
    compact_keyed_archive(spark, f"{work}/k2")
    merge_keyed_archive(spark, f"{work}/k2", enriched)
    assert rows(read_keyed_archive(spark, f"{work}/k1")) == rows(read_keyed_archive(spark, f"{work}/k2"))


def test_publish_raw_relays_every_payload(spark, case):
    folder, model = case
    got = Counter(_rows(jobs.publish_raw(spark, folder), ["kafka_partition", "kafka_offset", "value"]))
    assert got == Counter((m["kafka_partition"], m["kafka_offset"], m["value"]) for m in model.messages)


def test_unlocated_reasons(spark, case):
    from model import blank

    folder, model = case
    want = Counter()
    for r in model.current():
        if r["_method"] != "none":
            continue
        loc_key = r["_address_key"]
        if loc_key is None:
            want["no_profile"] += 1
        elif blank(loc_key):
            want["blank_key"] += 1
        elif loc_key in model.cache and None in model.cache[loc_key]:
            want["cache_negative"] += 1
        elif None in r["_geo"]:
            want["unknown_address"] += 1
        else:
            want["zero_point"] += 1
    got = {r["reason"]: r["posts"] for r in jobs.unlocated_reasons(spark, folder).collect()}
    names = ["no_profile", "blank_key", "cache_negative", "unknown_address", "zero_point"]
    assert got == {n: want.get(n, 0) for n in names}


def test_stale_cache_entries(spark, case):
    folder, model = case
    want = {}
    for key, (lon, lat) in model.cache.items():
        if lon is None or key not in model.gazetteer:
            continue
        glon, glat = model.gazetteer[key]
        if (lon, lat) != (glon, glat):
            want[key] = (lon, lat, glon, glat, _haversine(lon, lat, glon, glat))
    got = {r["address_key"]: (r["cached_lon"], r["cached_lat"], r["gazetteer_lon"], r["gazetteer_lat"], r["distance_km"])
           for r in jobs.stale_cache_entries(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][:4] == v[:4] and got[k][4] == pytest.approx(v[4])
