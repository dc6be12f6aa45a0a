"""Hourly figures per product, kept current by what each batch of posts changes.

A post can arrive late, again, or corrected.  The report counts only its latest
version, so a new version takes back what the one before added.  Batches write
these signed changes; the report is their sum, and earlier posts are never
counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.time import HOUR_MS, truncate_ms, utc_from_ms
from postlens.operators.analytics import hour_of
from postlens.operators.archive import ARRIVAL_ORDER
from postlens.sinks.archive import merge_keyed_archive, merges_so_far, read_keyed_archive
from postlens.sinks.files import exists

FIGURES = ("posts", "retweets", "favorites")
_SCHEMA = "arrival_hour timestamp_ntz, hour_start timestamp_ntz, topic string, posts bigint, retweets bigint, favorites bigint, batch_id bigint"


def _version() -> F.Column:
    hour = utc_from_ms(truncate_ms(F.col("timestamp").cast("bigint"), HOUR_MS))
    return F.struct(hour.alias("hour_start"), "topics", F.col("retweet_count").alias("retweets"), F.col("favorite_count").alias("favorites"))


def report_changes(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """What the arrived posts change: figures by arrival hour, event hour and topic, with their sign.

    `stored` has the current version of posts that arrived earlier.
    """
    columns = ["id", hour_of(F.col("kafka_ts")).alias("arrival_hour"), F.struct(*ARRIVAL_ORDER).alias("arrived"), _version().alias("version")]
    # Of a post that comes often, only the last version of each hour matters.
    last = arrived.select(*columns).groupBy("id", "arrival_hour").agg(F.max_by("version", "arrived").alias("version"))
    known = stored.join(arrived.select("id").distinct(), "id", "left_semi").select("id", F.lit(None).alias("arrival_hour"), _version().alias("version"))
    before = F.lag("version").over(Window.partitionBy("id").orderBy(F.asc_nulls_first("arrival_hour")))
    versions = last.unionByName(known).withColumn("before", before).where(F.col("arrival_hour").isNotNull())
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("version").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))
    parts = versions.select("arrival_hour", F.inline(signed)).select("arrival_hour", "sign", "v.*", F.explode("v.topics").alias("topic"))
    figure = {"posts": F.lit(1), "retweets": F.col("retweets"), "favorites": F.col("favorites")}
    sums = [F.sum((F.col("sign") * figure[name]).cast("bigint")).alias(name) for name in FIGURES]
    return parts.groupBy("arrival_hour", "hour_start", "topic").agg(*sums)


def update_topic_report(spark: SparkSession, store: str, rows: DataFrame, batch_id: int) -> None:
    """Take a batch of post rows into the report; batches are numbered from 0 and come in order of arrival.

    A batch that was taken in before changes nothing.  If a run fails half-way,
    the same batch can be run again: it counts from when its posts are merged.
    """
    if merges_so_far(spark, store) > batch_id:
        return
    changes = report_changes(read_keyed_archive(spark, store), rows).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{store}/changes")
    merge_keyed_archive(spark, store, rows)


def _summed(spark: SparkSession, store: str, keys: list[str]) -> DataFrame:
    path = f"{store}/changes"
    changes = spark.read.schema(_SCHEMA).parquet(path) if exists(spark, path) else spark.createDataFrame([], _SCHEMA)
    sums = changes.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in FIGURES])
    return sums.where(" OR ".join(f"{name} != 0" for name in FIGURES))


def topic_corrections(spark: SparkSession, store: str) -> DataFrame:
    """What each hour of arrivals changed in the report."""
    return _summed(spark, store, ["arrival_hour", "hour_start", "topic"])


def topic_report(spark: SparkSession, store: str) -> DataFrame:
    """The report: posts, retweets and favourites of current posts by event hour and topic."""
    return _summed(spark, store, ["hour_start", "topic"])
