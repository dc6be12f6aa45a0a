"""Inexact addresses, authors placed by contacts, and the profile of fields, each against a plain version.

All addresses, authors and payloads that are not read from tables are made up for the tests.
"""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from conftest import data_dir
from postlens.operators.contacts import place_by_contacts
from postlens.operators.field_profile import field_profile, field_types
from postlens.operators.inexact_addresses import match_inexactly
from postlens.plans import jobs
from postlens.plans.inputs import inputs_for


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _matches(addresses: list[str], gazetteer: list[tuple]) -> dict:
    places = {k: (k, lon, lat) for k, lon, lat in gazetteer if k.split() and (lon, lat) != (0, 0)}
    found = {}
    for address in addresses:
        padded = f" {' '.join(address.split())} "
        inside = [k for k in places if f" {' '.join(k.split())} " in padded]
        near = [(_edits(address, k), k) for k in places if abs(len(k) - len(address)) <= 2]
        near = [pair for pair in near if pair[0] <= 2]
        if inside:
            found[address] = (min(inside, key=lambda k: (-len(k), k)), None)
        elif near:
            found[address] = min(near)[::-1]
    return {a: (k, e, *places[k][1:]) for a, (k, e) in found.items()}


def _found(df) -> dict:
    assert df.columns == ["address_key", "matched_key", "edits", "lon", "lat"]
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def _match(spark, addresses, gazetteer) -> dict:
    asked = spark.createDataFrame([(a,) for a in addresses], "address_key string")
    return _found(match_inexactly(asked, spark.createDataFrame(gazetteer, "address_key string, lon double, lat double")))


def test_inexact_addresses_equal_all_pairs(spark):
    pick = random.Random(5)
    word = lambda most: "".join(pick.choices("abñ𝄞", k=pick.randint(1, most)))
    text = lambda: pick.choice([" ", "  ", " "]).join(word(pick.choice([3, 9, 14])) for _ in range(pick.randint(1, 3)))
    names = sorted({text() for _ in range(150)} | {" ", "san jose", "san  jose", "jose", "nowhere"})
    gazetteer = [(k, 0.0, 0.0) if k == "nowhere" else (k, float(i), 1.0) for i, k in enumerate(names)]

    def edited(key: str) -> str:
        for _ in range(pick.randint(1, 3)):
            at = pick.randint(0, len(key))
            key = key[:at] + pick.choice(["", "x", "xy"]) + key[at + pick.randint(0, 1) :]
        return key

    addresses = {edited(pick.choice(names)) for _ in range(300)} | {text() for _ in range(100)}
    addresses |= {"near san　jose city", "sanjose", "nowhere", "in nowhere", "josé", "x" * 3000}
    addresses = sorted(addresses - {""})
    expected = _matches(addresses, gazetteer)
    assert {None, 1, 2} <= {edits for _, edits, *_ in expected.values()}
    assert _match(spark, addresses, gazetteer) == expected
    assert _match(spark, addresses, []) == {} == _match(spark, [], gazetteer)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unknown_addresses_of_the_tables(spark, folder):
    tables = data_dir(folder)
    unknown = [r.address_key for r in jobs.geocode_addresses(spark, tables).where("NOT found").collect()]
    gazetteer = [tuple(r) for r in inputs_for(spark, tables).gazetteer.select("address_key", "lon", "lat").collect()]
    assert _found(jobs.geocode_inexact_addresses(spark, tables)) == _matches(unknown, gazetteer)


def _placed(posts: list[tuple]) -> dict:
    points, contacts = defaultdict(Counter), defaultdict(set)
    names = {name for name, *_ in posts}
    for name, lon, lat, mentions in posts:
        if lon is not None and lat is not None:
            points[name][lon, lat] += 1
        for other in set(mentions or ()) & names - {name}:
            contacts[name].add(other)
            contacts[other].add(name)
    best = lambda counts: min(counts.items(), key=lambda item: (-item[1], item[0]))
    known, found, turn = {name: best(counts)[0] for name, counts in points.items()}, {}, 0
    while True:
        turn += 1
        new = {n: best(Counter(known[c] for c in contacts[n] if c in known)) for n in names - known.keys() if contacts[n] & known.keys()}
        if not new:
            return found
        found |= {n: (*point, turn, count) for n, (point, count) in new.items()}
        known |= {n: point for n, (point, _) in new.items()}


def _rows(df) -> dict:
    assert df.columns == ["user_name", "longitude", "latitude", "round", "contacts"]
    return {r.user_name: tuple(r)[1:] for r in df.collect()}


def test_places_spread_from_contact_to_contact(spark):
    pick = random.Random(8)
    posts = []
    for _ in range(400):
        point = (float(pick.randint(0, 2)), float(pick.randint(0, 2))) if pick.random() < 0.1 else (None, None)
        posts.append((f"u{pick.randint(0, 200)}", *point, [f"u{pick.randint(0, 260)}" for _ in range(pick.randint(0, 2))]))
    posts += [(f"chain{i}", 5.0 if i == 0 else None, 6.0, [f"chain{i + 1}"]) for i in range(5)]
    posts += [("alone", None, None, ["alone", "stranger"]), ("far", None, None, None)]
    schema = "user_name string, longitude double, latitude double, mentions array<string>"
    assert _rows(place_by_contacts(spark.createDataFrame(posts, schema))) == _placed(posts)
    assert _rows(place_by_contacts(spark.createDataFrame([], schema))) == {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_authors_of_the_tables_are_placed(spark, folder):
    tables = data_dir(folder)
    inp = inputs_for(spark, tables)
    values = {(r.kafka_partition, r.kafka_offset): r.value for r in inp.messages.collect()}
    posts = []
    for r in inp.current.collect():
        mentions = json.loads(values[r.kafka_partition, r.kafka_offset])["entities"]["user_mentions"]
        posts.append((r.user_name, r.longitude, r.latitude, [m.get("screen_name") for m in mentions]))
    assert _rows(jobs.locate_authors_by_contacts(spark, tables)) == _placed(posts)


def test_paths_and_types_of_a_payload():
    payload = '{"a": {"b": [1, [null, {"c.d": true}], {}], "B": ""}, "a.B": 1e3, "n": %s, "\\ud800": []}' % ("9" * 5000)
    assert field_types(payload) == {
        ("a", "object"), ("a.b", "array"), ("a.b.[]", "number"), ("a.b.[]", "array"), ("a.b.[]", "object"),
        ("a.b.[].[]", "null"), ("a.b.[].[]", "object"), ("a.b.[].[].c.d", "boolean"), ("a.B", "string"),
        ("a.B", "number"), ("n", "number"), ("?", "array"),
    }
    assert field_types("{}") == set()


def test_profile_counts_messages_and_their_times(spark):
    day = lambda n: datetime(2026, 5, n)
    rows = [('{"a": [1, 2]}', day(3)), ('{"a": [1]}', day(1)), ('{"a": null}', day(2)), ("{}", day(9))]
    found = field_profile(spark.createDataFrame(rows, "value string, kafka_ts timestamp_ntz").repartition(3))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "array", 2, day(1), day(3)), ("a.[]", "number", 2, day(1), day(3)), ("a", "null", 1, day(2), day(2)),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_object_of_the_log_is_profiled(spark, folder):
    tables = data_dir(folder)
    reasons = {(r.kafka_partition, r.kafka_offset): r.reason for r in jobs.conform_posts(spark, tables).collect()}
    expected: dict = {}
    for r in inputs_for(spark, tables).messages.collect():
        if reasons[r.kafka_partition, r.kafka_offset] != "not_json":
            for field in field_types(r.value):
                expected.setdefault(field, []).append(r.kafka_ts)
    found = {(r.path, r.type): (r.messages, r.first_seen, r.last_seen) for r in jobs.feed_field_profile(spark, tables).collect()}
    assert found == {field: (len(times), min(times), max(times)) for field, times in expected.items()}
