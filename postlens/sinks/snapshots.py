"""Stores rewritten as a whole: immutable snapshots behind a pointer file.

Parquet has no row delete, so a store that must be purged in place is kept
as a folder of snapshots.  A rewrite writes a complete new snapshot first and
only then replaces the small `_CURRENT` pointer (write to a temporary name,
then rename), so a reader sees either the old or the new snapshot, never a
half-purged one.  Old snapshots are left for the storage's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from postlens.sinks.files import read_text, replace_text

POINTER = "_CURRENT"


def current_snapshot(spark: SparkSession, store: str) -> str | None:
    name = read_text(spark, f"{store}/{POINTER}")
    name = name.strip() if name else ""
    return f"{store}/{name}" if name else None


def snapshot_label(snapshot: str) -> int:
    """The label that a snapshot was published with."""
    return int(snapshot.rsplit("/", 1)[-1].split("-", 2)[2])


def _set_pointer(spark: SparkSession, store: str, snapshot_name: str) -> None:
    replace_text(spark, f"{store}/{POINTER}", snapshot_name + "\n")


def publish_snapshot(
    spark: SparkSession, store: str, rows: DataFrame, partition_by: tuple[str, ...] = (), label: int = -1
) -> str:
    """Write `rows` as a new snapshot of `store` and make it current.

    `label` is kept in the snapshot's name (see `snapshot_label`), so it
    becomes current in the same step as the rows.
    """
    name = f"snapshot-{uuid.uuid4().hex[:12]}-{label}"
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{store}/{name}")
    _set_pointer(spark, store, name)
    return f"{store}/{name}"


def read_snapshot(spark: SparkSession, store: str) -> DataFrame:
    path = current_snapshot(spark, store)
    if path is None:
        raise FileNotFoundError(f"{store} has no published snapshot")
    return spark.read.parquet(path)
