"""Keyed views of the log: current post per id, first delivery per payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sinks.scratch import Scratch

ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]


def group_by_hashed_key(rows: DataFrame, key: str):
    """Group by (hash of key, key).

    Aggregates over structs run as sort-based aggregations; grouping first
    by a 64-bit hash gives the sort a discriminating key prefix (post ids
    share their leading digits, payloads are long texts), while the key
    itself keeps the grouping exact.
    """
    return rows.groupBy(F.xxhash64(key).alias("__key_hash"), F.col(key))


def latest_by_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per `key`: the row with the greatest `order` tuple.

    An aggregate (`max_by`) rather than a window: each task keeps one
    candidate per key before the shuffle, so a key repeated millions of times
    costs one row per task, not a single overloaded sort.
    """
    others = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return group_by_hashed_key(rows, key).agg(best.alias("__row")).select(key, "__row.*")


def current_posts(enriched: DataFrame) -> DataFrame:
    """The current version of each post id: its most recently received row.

    Most ids arrive once.  Those that may not have are told first, by their
    hashes alone, so that only their rows are sorted and shuffled to find the
    latest; all others stay where they are.  The hashes are written to a table,
    which is broadcast while it is small.
    """
    hashed = enriched.withColumn("__id_hash", F.xxhash64("id"))
    repeated = hashed.groupBy("__id_hash").agg(F.count("*").alias("n")).where("n > 1").select("__id_hash")
    repeated = Scratch(enriched.sparkSession, "current_posts").keep("repeated", repeated)
    latest = latest_by_key(hashed.join(repeated, "__id_hash", "left_semi").drop("__id_hash"), "id", ARRIVAL_ORDER)
    return hashed.join(repeated, "__id_hash", "left_anti").drop("__id_hash").unionByName(latest)


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct payload, from its first delivery, with a copy count.

    Payloads are grouped by their exact text.  Partial aggregation keeps one
    candidate per payload per task, so redelivery storms shrink before the
    shuffle.
    """
    first = F.min_by(
        F.struct("kafka_partition", "kafka_offset"),
        F.struct(*ARRIVAL_ORDER),
    )
    return (
        group_by_hashed_key(messages, "value")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("first.kafka_partition", "first.kafka_offset", "value", "copies")
    )
