"""Spark jobs compared with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from conftest import data_dir
from postlens.oracles import ORACLE_SQL
from postlens.plans import jobs, streams

TABLES = ["post_messages", "topic_rules", "sink_registry", "geocode_cache", "gazetteer", "geocoder_responses"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, name, folder_name):
    folder = data_dir(folder_name)
    cols, want = _duck(folder, ORACLE_SQL[name])
    df = (getattr(jobs, name, None) or getattr(streams, name))(spark, folder)
    assert df.columns == cols
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    assert Counter(got) == Counter(want)
