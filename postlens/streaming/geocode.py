"""The geocode cache as state across micro-batches.

The cache lives in a folder:

- `base/`: the imported dump, published when the stream first starts, laid out
  by hash bucket of the key;
- `delta/batch_id=N/`: the keys first met and resolved in micro-batch N
  (positives and negatives), written with dynamic partition overwrite.

Micro-batch N reads the base's buckets that its own keys fall in plus the
deltas of earlier batches, resolves only the keys none of them holds, and
writes them as delta N.  A replay of batch N after a failure reads the same
earlier state and reuses its delta, so no key is ever stored twice, and keys
from earlier batches are read from the cache instead of being resolved again.

Every `COMPACT_AFTER` batches the earlier deltas are folded into a new base.
The base's name says up to which batch it holds them, so readers switch to the
new base and leave the old deltas out in one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.geocode import extract_geocodes, geocode_addresses, geocode_online, key_counts
from postlens.sinks.files import exists
from postlens.sinks.snapshots import current_snapshot, publish_snapshot, snapshot_label

# Hash buckets of the cache's base layout: a micro-batch only opens the
# folders of the buckets its own keys fall in.
CACHE_BUCKETS = 256

# Deltas of so many batches are folded into the base.
COMPACT_AFTER = 100

_COLUMNS = ["address_key", "lon", "lat"]
_BASE_SCHEMA = "address_key string, lon double, lat double, resolved_here boolean, bucket int"
_DELTA_SCHEMA = "address_key string, lon double, lat double, batch_id bigint"


def key_bucket(key: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(CACHE_BUCKETS)).cast("int")


class IncrementalCache:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = f"{self.root}/base"
        self.delta_path = f"{self.root}/delta"

    def _exists(self, path: str) -> bool:
        return exists(self.spark, path)

    def initialize(self, imported: DataFrame) -> None:
        """Publish the imported dump once; a restart keeps the existing base.

        The base is a snapshot behind a pointer file, so a start interrupted
        half-way leaves no partial base behind the pointer.
        """
        if current_snapshot(self.spark, self.base_path) is None:
            self._publish(imported.select("address_key", "lon", "lat", F.lit(False).alias("resolved_here")), -1)

    def _publish(self, rows: DataFrame, through: int) -> None:
        placed = rows.withColumn("bucket", key_bucket(F.col("address_key")))
        publish_snapshot(self.spark, self.base_path, placed, partition_by=("bucket",), label=through)

    def _read(self, before_batch: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The cache with `resolved_here`, as of the start of a micro-batch, and only the given buckets of the base."""
        current = current_snapshot(self.spark, self.base_path)
        # Neither an empty cache nor a batch without new keys leaves files with
        # a schema, so schemas are given, never inferred.
        base = self.spark.read.schema(_BASE_SCHEMA).parquet(current)
        if buckets is not None:
            base = base.where(F.col("bucket").isin(buckets))
        base = base.select(*_COLUMNS, "resolved_here")
        if not self._exists(self.delta_path):
            return base
        deltas = self.spark.read.schema(_DELTA_SCHEMA).parquet(self.delta_path)
        deltas = deltas.where(F.col("batch_id") > snapshot_label(current))
        if before_batch is not None:
            deltas = deltas.where(F.col("batch_id") < before_batch)
        return base.unionByName(deltas.select(*_COLUMNS, F.lit(True).alias("resolved_here")))

    def _compact(self, batch_id: int) -> None:
        """Fold the deltas of the batches before this one into a new base, if there are many."""
        through = snapshot_label(current_snapshot(self.spark, self.base_path))
        if batch_id - 1 - through >= COMPACT_AFTER:
            self._publish(self._read(before_batch=batch_id), batch_id - 1)

    def update(
        self,
        posts: DataFrame,
        gazetteer: DataFrame,
        batch_id: int,
        fetch: Callable[[str], str | None] | None = None,
    ) -> DataFrame:
        """Resolve this batch's new profile keys, store them; return the cache to use.

        Keys are resolved against the gazetteer, or with `fetch` (an online
        geocoder, see `geocode_online`) when given; uncacheable replies are
        not stored, so those keys are asked again in a later batch.  A
        replayed batch whose delta was already committed reuses it and
        resolves nothing.
        """
        batch_id = int(batch_id)
        self._compact(batch_id)
        # At most CACHE_BUCKETS numbers; the base's scan opens only their folders.
        keys = key_counts(posts, "profile_key")
        buckets = [r[0] for r in keys.select(key_bucket(F.col("address_key"))).distinct().collect()]
        known = self._read(batch_id, buckets).select(*_COLUMNS)
        if not self._exists(f"{self.delta_path}/batch_id={batch_id}"):
            misses = keys.join(known.select("address_key"), "address_key", "left_anti")
            if fetch is None:
                resolved = geocode_addresses(misses, gazetteer).select(*_COLUMNS)
            else:
                replies = extract_geocodes(geocode_online(misses, fetch))
                resolved = replies.where(F.col("cacheable")).select(*_COLUMNS)
            (
                resolved.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(self.delta_path)
            )
        mine = self.spark.read.schema(_DELTA_SCHEMA).parquet(self.delta_path).where(F.col("batch_id") == batch_id)
        return known.unionByName(mine.select(*_COLUMNS))

    def final(self) -> DataFrame:
        """The whole cache with `resolved_here` marking keys added by the stream."""
        return self._read()
