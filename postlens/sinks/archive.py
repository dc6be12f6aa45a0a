"""The post archive: day-partitioned files and a keyed (one row per id) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.time import utc_from_ms
from postlens.operators.archive import ARRIVAL_ORDER, latest_by_key
from postlens.schemas import MESSAGE_SCHEMA, POST_COLUMNS, POST_SCHEMA
from postlens.sinks.files import exists
from postlens.sinks.snapshots import current_snapshot, publish_snapshot, snapshot_label

ARCHIVE_COLUMNS = POST_COLUMNS + ["kafka_partition", "kafka_offset", "kafka_ts"]


def with_day(rows: DataFrame) -> DataFrame:
    """Add `day`, the UTC event day (DATE) of a post row, for partitioning."""
    return rows.withColumn("day", F.to_date(F.substring("date", 1, 10)))


def write_by_day(enriched: DataFrame, path: str, all_columns: bool = False) -> None:
    """Write post rows partitioned by UTC event day, ordered by event time.

    Rows are range-partitioned on (day, event time) so that a busy day is
    spread over many tasks and each file holds a contiguous time range; a
    rewrite replaces only the days present in `enriched` (dynamic partition
    overwrite).  Readers filtering on `day` skip whole folders.
    """
    if all_columns:
        rows = enriched.withColumn("ts_ms", F.col("timestamp").cast("bigint"))
    else:
        rows = enriched.select(*ARCHIVE_COLUMNS, F.col("timestamp").cast("bigint").alias("ts_ms"))
    rows = with_day(rows.drop("day"))
    (
        rows.repartitionByRange("day", "ts_ms")
        .sortWithinPartitions("day", "ts_ms")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned archive with `day` as text (no type inference)."""
    rows = spark.read.option("basePath", path).parquet(path)
    return rows.withColumn("day", F.date_format(F.col("day").cast("date"), "yyyy-MM-dd"))


def read_day_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per day partition of a day-partitioned archive."""
    return read_by_day(spark, path).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


# -- tables that grow by merges ------------------------------------------------------
#
# A merge writes only its own rows, into a folder with the next number.  Readers
# resolve all merges by key; `compact` replaces them by one resolved snapshot,
# whose name says up to which merge it stands for.  One writer merges at a time.


def _merges(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    schema = T.StructType([*schema.fields, T.StructField("merge_id", T.LongType())])
    path = f"{store}/merges"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _last_merge(spark: SparkSession, store: str, schema: T.StructType) -> int:
    compacted = current_snapshot(spark, store)
    last = _merges(spark, store, schema).agg(F.max("merge_id")).first()[0]
    return max(-1 if last is None else last, snapshot_label(compacted) if compacted else -1)


def merges_so_far(spark: SparkSession, store: str) -> int:
    """How many batches of posts a keyed archive has taken in."""
    return _last_merge(spark, store, ARCHIVE_SCHEMA) + 1


def _append_merge(spark: SparkSession, store: str, rows: DataFrame) -> None:
    number = _last_merge(spark, store, rows.schema) + 1
    rows.write.mode("errorifexists").parquet(f"{store}/merges/merge_id={number}")


def _read_merges(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """Rows of the last compaction and of every merge since, not yet resolved."""
    merges, compacted = _merges(spark, store, schema), current_snapshot(spark, store)
    if compacted is None:
        return merges.drop("merge_id")
    newer = merges.where(F.col("merge_id") > snapshot_label(compacted)).drop("merge_id")
    return spark.read.schema(schema).parquet(compacted).unionByName(newer)


ARCHIVE_SCHEMA = T.StructType([*POST_SCHEMA.fields, *[MESSAGE_SCHEMA[c] for c in ARCHIVE_COLUMNS[len(POST_COLUMNS) :]]])


def merge_keyed_archive(spark: SparkSession, store: str, new_rows: DataFrame) -> None:
    """Merge post rows into a keyed archive; writes the latest received row of each id among them.

    Merging in parts, or the same rows again, gives the same archive.
    """
    _append_merge(spark, store, latest_by_key(new_rows.select(*ARCHIVE_COLUMNS), "id", ARRIVAL_ORDER))


def read_keyed_archive(spark: SparkSession, store: str) -> DataFrame:
    """One row per id: the one with the greatest (kafka_ts, kafka_partition, kafka_offset)."""
    return latest_by_key(_read_merges(spark, store, ARCHIVE_SCHEMA), "id", ARRIVAL_ORDER)


def compact_keyed_archive(spark: SparkSession, store: str) -> None:
    """Replace all merges so far by one table of the latest rows."""
    last = _last_merge(spark, store, ARCHIVE_SCHEMA)
    publish_snapshot(spark, store, read_keyed_archive(spark, store), label=last)


# -- author table -----------------------------------------------------------------

_AUTHOR_ORDER = ["ts_ms", "kafka_ts", "kafka_partition", "kafka_offset"]
_PROFILE = ["followers", "friends", "verified", "geo_enabled"]


def author_post_state(valid: DataFrame) -> DataFrame:
    """One row per (author, post id): the post's latest profile and time span.

    This is the mergeable state of the author table: distinct posts can be
    counted after a merge only if the ids are kept.
    """
    latest = F.max_by(F.struct(*_PROFILE, *_AUTHOR_ORDER), F.struct(*_AUTHOR_ORDER))
    return valid.groupBy("user_name", "id").agg(
        latest.alias("latest"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )


def _merge_author_states(states: DataFrame) -> DataFrame:
    latest = F.max_by(F.col("latest"), F.struct(*[F.col("latest")[c] for c in _AUTHOR_ORDER]))
    return states.groupBy("user_name", "id").agg(
        latest.alias("latest"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )


AUTHOR_STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField(
            "latest",
            T.StructType(
                [
                    *[POST_SCHEMA[c] for c in _PROFILE],
                    T.StructField("ts_ms", T.LongType()),
                    *[MESSAGE_SCHEMA[c] for c in _AUTHOR_ORDER[1:]],
                ]
            ),
        ),
        T.StructField("first_ms", T.LongType()),
        T.StructField("last_ms", T.LongType()),
    ]
)


def merge_author_table(spark: SparkSession, store: str, valid: DataFrame) -> None:
    """Upsert messages into the author table; merging in parts equals all at once."""
    _append_merge(spark, store, author_post_state(valid))


def read_author_table(spark: SparkSession, store: str) -> DataFrame:
    """The author table's state, one row per author and post id."""
    return _merge_author_states(_read_merges(spark, store, AUTHOR_STATE_SCHEMA))


def compact_author_table(spark: SparkSession, store: str) -> None:
    """Replace all merges so far by one resolved table."""
    last = _last_merge(spark, store, AUTHOR_STATE_SCHEMA)
    publish_snapshot(spark, store, read_author_table(spark, store), label=last)


def author_profiles(state: DataFrame) -> DataFrame:
    """One row per author from the author table state."""
    latest = F.max_by(F.col("latest"), F.struct(*[F.col("latest")[c] for c in _AUTHOR_ORDER]))
    agg = state.groupBy("user_name").agg(
        latest.alias("p"),
        F.count(F.lit(1)).alias("posts"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )
    return agg.select(
        "user_name",
        *[F.col("p")[c].alias(c) for c in _PROFILE],
        "posts",
        utc_from_ms(F.col("first_ms")).alias("first_seen"),
        utc_from_ms(F.col("last_ms")).alias("last_seen"),
    )
