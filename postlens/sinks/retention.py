"""Rolling stores: retention windows and in-place expiry.

A rolling store keeps the posts whose event time is at least `as_of` minus
its retention (inclusive; posts newer than `as_of` stay).  Windows nest: a
post inside the shortest window is inside every longer one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import MINUTE_MS
from postlens.schemas import POST_COLUMNS
from postlens.sinks.stores import Sink, purge_store, read_store_rows

# Default as-of time of the retention reports: 2026-05-07 00:00:00 UTC.
DEFAULT_AS_OF_MS = 1778112000000


def event_ms(col: str = "timestamp") -> F.Column:
    """Event time of a stored post row: the integer value of `timestamp`."""
    return F.col(col).cast("bigint")


def rolling_windows(rows: DataFrame, stores: list[tuple[str, int]], as_of_ms: int) -> DataFrame:
    """One row per (rolling store, post row inside its window).

    The registry is small, so each row tests every store's cutoff inline and
    emits the names of the stores it belongs to: no join, no shuffle.
    """
    if not stores:
        return rows.select(F.lit(None).cast("string").alias("sink_name"), *POST_COLUMNS).where(F.lit(False))
    cutoffs = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit(as_of_ms - minutes * MINUTE_MS).alias("cutoff"))
            for name, minutes in stores
        ]
    )
    ts = event_ms()
    member_of = F.transform(F.filter(cutoffs, lambda s: ts >= s["cutoff"]), lambda s: s["name"])
    earliest = as_of_ms - max(minutes for _, minutes in stores) * MINUTE_MS
    return prune_days(rows, earliest).select(F.explode(member_of).alias("sink_name"), *POST_COLUMNS)


def prune_days(rows: DataFrame, earliest_ms: int) -> DataFrame:
    """Skip day partitions wholly before `earliest_ms` when rows carry `day`.

    The condition is implied by any event-time filter at or after
    `earliest_ms`, and on a day-partitioned table it is answered from the
    folder names, before any file is opened.
    """
    if "day" not in rows.columns:
        return rows
    first_day = datetime.fromtimestamp(earliest_ms // 1000, tz=timezone.utc).date()
    return rows.where(F.col("day") >= F.lit(first_day))


def expire_store(spark: SparkSession, sink: Sink, root: str, as_of_ms: int) -> tuple[int, int]:
    """Purge a rolling store to its retention window; return (rows kept, rows removed).

    Permanent stores have no window and are left as they are.  Days of earlier
    purges that lie wholly outside the window are not opened for the rewrite.
    """
    if sink.time_minutes is None:
        return read_store_rows(spark, sink, root).count(), 0
    earliest = as_of_ms - sink.time_minutes * MINUTE_MS
    before = read_store_rows(spark, sink, root).count()
    purge_store(spark, sink, root, lambda rows: rows.where(event_ms() >= F.lit(earliest)))
    kept = read_store_rows(spark, sink, root).count()
    return kept, before - kept


def expire_stores(spark: SparkSession, sinks: list[Sink], root: str, as_of_ms: int) -> DataFrame:
    """Purge every rolling store of the registry; one row for each with the rows kept and removed."""
    rolling = [s for s in sinks if s.supported and s.time_minutes is not None]
    # Stores are independent: their rewrites run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, len(rolling))) as pool:
        counts = list(pool.map(lambda s: expire_store(spark, s, root, as_of_ms), rolling))
    report = [(s.name, s.time_minutes, kept, removed) for s, (kept, removed) in zip(rolling, counts)]
    return spark.createDataFrame(report, "name string, time_minutes int, kept bigint, removed bigint")
