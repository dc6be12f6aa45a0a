"""Hotspots against a comparison of all pairs. Posts that are not read from tables are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from postlens.operators.hotspots import hotspots
from postlens.plans import jobs
from postlens.plans.inputs import inputs_for
from postlens.sinks.scratch import Scratch


def _all_pairs(posts: list[tuple], needed: int, reach: float) -> dict:
    posts = [p for p in posts if None not in p and abs(p[1]) <= 180 and abs(p[2]) <= 90]
    if not posts:
        return {}
    lon, lat = np.radians(np.array([p[1:] for p in posts], float)).T
    a = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    near = 2 * 6371.0 * np.arcsin(np.minimum(1, np.sqrt(a))) <= reach
    left, found = set(np.flatnonzero(near.sum(axis=1) >= needed).tolist()), {}
    while left:
        group, ahead = set(), [left.pop()]
        while ahead:
            at = ahead.pop()
            group.add(at)
            more = left & set(np.flatnonzero(near[at]).tolist())
            left -= more
            ahead += more
        least = min((posts[i] for i in group), key=lambda p: int(p[0]))
        found[least[0]] = (*least[1:], len(group))
    return found


def _rows(df) -> dict:
    assert df.columns == ["hotspot_id", "longitude", "latitude", "posts"]
    return {r.hotspot_id: tuple(r)[1:] for r in df.collect()}


def _found(spark, posts, *settings) -> dict:
    return _rows(hotspots(spark.createDataFrame(posts, "id string, longitude double, latitude double"), *settings))


def test_hotspots_equal_all_pairs(spark):
    pick = np.random.default_rng(4)
    places = []
    # Towns of several sizes, at the date line and a pole too; a road; a point with many posts; two dense towns just out of reach.
    for lon, lat, n, wide in [(2, 41, 700, 0.12), (2.5, 41.1, 60, 0.2), (180, 10, 60, 0.1), (30, 89.98, 60, 3), (-70, -33, 40, 0.3)]:
        places += np.c_[lon + wide * pick.normal(size=n), lat + min(wide, 0.2) * pick.normal(size=n)].tolist()
    places += [[5 + i * 0.02, 50.0] for i in range(60)] + [[7.5, 20.0]] * 30 + [[7.5, 20.08]]
    for start in (0.0, 0.0899 + 0.01 + 0.0002):
        places += [[60 + start + 0.01 * a, 0.01 * b] for a, b in pick.random((400, 2)).tolist()]
    places += np.c_[pick.uniform(-180, 180, 50), pick.uniform(-90, 90, 50)].tolist()
    places = [[(lon + 180) % 360 - 180, min(lat, 180 - lat)] for lon, lat in places]
    places += [[None, 1.0], [1.0, None], [181.0, 0.0], [180.0, 10.0], [-180.0, 10.0]]
    ids = pick.permutation(len(places)) * 7 + 5
    posts = [(str(i), *place) for i, place in zip(ids.tolist(), places)]
    for settings in ((10, 10.0), (3, 25.0)):
        expected = _all_pairs(posts, *settings)
        assert len(expected) > 5
        assert _found(spark, posts, *settings) == expected


def test_no_hotspots(spark):
    assert _found(spark, []) == {} == _found(spark, [("1", 1.0, 1.0)] + [(str(i), None, None) for i in range(20)])
    assert _found(spark, [(str(i), 0.0, 0.0) for i in range(9, 19)]) == {"9": (0.0, 0.0, 10)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hotspots_of_the_tables(spark, folder):
    tables = data_dir(folder)
    posts = [tuple(r) for r in inputs_for(spark, tables).current.select("id", "longitude", "latitude").collect()]
    assert _rows(jobs.map_hotspots(spark, tables)) == _all_pairs(posts, 10, 10.0)


def _made_up(places) -> list[tuple]:
    return [(str(i), float(lon), float(lat)) for i, (lon, lat) in enumerate(places, 1)]


def test_points_of_a_crowded_cube_count_those_of_its_neighbours(spark):
    pick = np.random.default_rng(8)
    posts = _made_up(np.r_[pick.normal([20, 5], 0.012, (24, 2)), pick.normal([20.05, 5.05], 0.03, (24, 2))])
    expected = _all_pairs(posts, 30, 10.0)
    assert expected and _found(spark, posts, 30, 10.0) == expected


def test_scattered_posts_are_compared_without_tables_of_pairs(spark, monkeypatch):
    """Whatever grows with the pairs of neighbouring places must not be stored; only crowded cubes need such tables."""
    rows, keep = {}, Scratch.keep

    def counted(self, name, table):
        kept = keep(self, name, table)
        rows[name] = kept.count()
        return kept

    monkeypatch.setattr(Scratch, "keep", counted)
    posts = _made_up(np.random.default_rng(9).uniform([10, 0], [10.6, 0.6], (250, 2)))
    assert _found(spark, posts) == _all_pairs(posts, 10, 10.0)
    assert rows["dense-pairs-0"] == rows["links-pairs-0"] == 0
