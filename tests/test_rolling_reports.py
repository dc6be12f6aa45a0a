"""Reports that are kept current: corrections of hourly figures, and reach from stored sketches."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import ceil

from conftest import data_dir
from postlens.operators.archive import ARRIVAL_ORDER
from postlens.plans import jobs
from postlens.plans.inputs import inputs_for
from postlens.sinks.topic_report import FIGURES, topic_corrections, topic_report, update_topic_report

HOUR = timedelta(hours=1)


def _hour(ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(hours=ms // 3_600_000)


def _figures(versions: dict) -> Counter:
    found: Counter = Counter()
    for r in versions.values():
        for topic in r.topics:
            for name, value in zip(FIGURES, (1, r.retweet_count, r.favorite_count)):
                found[(_hour(int(r.timestamp)), topic, name)] += value
    return found


def _expected(rows: list) -> dict[tuple, tuple]:
    """The report at the end of each hour minus the one at its start, each counted in full."""
    by_hour, versions, before, result = defaultdict(list), {}, Counter(), {}
    for r in sorted(rows, key=lambda r: [r[c] for c in ARRIVAL_ORDER]):
        by_hour[r.kafka_ts.replace(minute=0, second=0, microsecond=0)].append(r)
    for hour, arrived in sorted(by_hour.items()):
        versions |= {r.id: r for r in arrived}
        now = _figures(versions)
        for key in {k[:2] for k in now.keys() | before.keys()}:
            change = tuple(now[(*key, name)] - before[(*key, name)] for name in FIGURES)
            if any(change):
                result[(hour, *key)] = change
        before = now
    return result


def _rows(frame, keys: int) -> dict[tuple, tuple]:
    return {tuple(r)[:keys]: tuple(r)[keys:] for r in frame.collect()}


def test_corrections_in_one_batch_or_many(spark):
    for name in ("sf0.001", "odd"):
        folder = data_dir(name)
        rows = inputs_for(spark, folder).enriched
        stored = rows.collect()
        expected = _expected(stored)
        assert _rows(jobs.topic_report_corrections(spark, folder), 3) == expected

    store = tempfile.mkdtemp(prefix="postlens-report-")
    ordered = sorted(stored, key=lambda r: [r[c] for c in ARRIVAL_ORDER])
    size = ceil(len(ordered) / 4)
    for batch in range(4):
        part = spark.createDataFrame(ordered[batch * size : (batch + 1) * size], rows.schema)
        update_topic_report(spark, store, part, batch)
        # A replay changes nothing.
        update_topic_report(spark, store, part, batch)
    assert _rows(topic_corrections(spark, store), 3) == expected
    final = _figures({r.id: r for r in ordered})
    keys = {k[:2] for k in final}
    assert _rows(topic_report(spark, store), 2) == {k: tuple(final[(*k, name)] for name in FIGURES) for k in keys}


def test_reach_lies_within_its_error(spark):
    folder = data_dir("sf0.01")
    authors, followers = defaultdict(set), defaultdict(list)
    for r in inputs_for(spark, folder).current.collect():
        for topic in r.topics:
            for back in range(24):
                key = (_hour(int(r.timestamp)) - back * HOUR, topic)
                authors[key].add(r.user_name)
                followers[key].append(r.followers)
    found = _rows(jobs.topic_reach_rolling(spark, folder), 2)
    assert found.keys() == authors.keys()
    for key, (people, median) in found.items():
        assert abs(people - len(authors[key])) <= 0.05 * len(authors[key]), key
        values = sorted(followers[key])
        low, high = values.index(median) + 1, len(values) - values[::-1].index(median)
        middle, room = ceil(len(values) / 2), 0.01 * len(values)
        assert low - room <= middle <= high + room, key
