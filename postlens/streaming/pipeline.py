"""The streaming enrichment pipeline.

The log is consumed in micro-batches (every 10 seconds of processing time by
default).  Each micro-batch is parsed once and persisted, then:

1. rejected messages go to the quarantine (partition `batch_id`);
2. new profile keys are resolved once and added to the geocode cache;
3. posts are located and written once to every supported store.

All writes of a micro-batch replace that batch's partition only, and the
source offsets are checkpointed, so stopping, restarting or replaying a batch
neither loses nor repeats a row in any store.  Late messages are written like
the others: there is no watermark on this path.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.config import parse_tasks
from postlens.operators.enrich import check_post_schema, flatten_valid, tagged_posts
from postlens.operators.geocode import locate
from postlens.operators.joins import lookups_removed_after
from postlens.operators.parse import parse_messages
from postlens.sinks.deletions import deleted_posts, note_deleted, without_deleted
from postlens.sinks.retention import expire_stores
from postlens.sinks.stores import MODE_FILES, Sink, fan_out
from postlens.sources.messages import spread_for_parsing
from postlens.sources.settings import TopicRule
from postlens.streaming.geocode import IncrementalCache

DEFAULT_TRIGGER_SECONDS = 10


@dataclass
class StreamSettings:
    """Start-up snapshot of everything a micro-batch needs."""

    rules: list[TopicRule]
    phrase_words: list[list[str]]
    sinks: list[Sink]
    gazetteer: DataFrame
    root: str
    mode: str = MODE_FILES
    # Online geocoder for cache misses (address key -> reply body); the
    # gazetteer is used when it is None.
    fetch: Callable[[str], str | None] | None = None
    # Purge the rolling stores after each micro-batch, as of this event time
    # in epoch ms; None leaves them to `expire_stores`.
    expire_as_of_ms: int | None = None
    # Note the posts that delete notices name, and store none of them from then on.
    honour_deletes: bool = False


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, settings: StreamSettings, cache: IncrementalCache) -> None:
    """Enrich one micro-batch and write it everywhere (idempotent per batch id)."""
    parsed = parse_messages(spread_for_parsing(batch, parse_tasks(spark)))
    keep = ("reason", "value")
    tagged = tagged_posts(flatten_valid(parsed, keep=keep), settings.rules, settings.phrase_words)
    # Only rejected messages keep their payload (for the quarantine); the
    # persisted batch then holds flat columns, not raw JSON, for valid posts.
    flat = tagged.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
    try:
        # Fill the cache before the concurrent writes below, so the batch is
        # parsed once rather than once per job that reads it.
        flat.count()
        rejected = flat.where(F.col("reason").isNotNull()).select(
            "kafka_partition", "kafka_offset", "kafka_ts", "value", "reason", F.lit(int(batch_id)).cast("bigint").alias("batch_id")
        )
        quarantine = (
            rejected.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
        )
        with ThreadPoolExecutor(max_workers=1) as pool:
            # The quarantine does not depend on geocoding: write it meanwhile.
            pending = pool.submit(quarantine.parquet, f"{settings.root}/quarantine")
            valid = flat.where(F.col("reason").isNull())
            known = cache.update(valid, settings.gazetteer, batch_id, settings.fetch)
            empty_gazetteer = spark.createDataFrame([], settings.gazetteer.schema)
            located = check_post_schema(locate(valid, known, empty_gazetteer))
            if settings.honour_deletes:
                note_deleted(rejected, settings.root, batch_id)
                located = without_deleted(located, deleted_posts(spark, settings.root))
            fan_out(spark, located, settings.sinks, batch_id, settings.root, settings.mode)
            pending.result()
    finally:
        flat.unpersist()


def start_enrich_stream(
    spark: SparkSession,
    messages: DataFrame,
    settings: StreamSettings,
    imported_cache: DataFrame,
    checkpoint: str,
    available_now: bool = False,
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Start the pipeline on a streaming DataFrame of log messages."""
    if settings.expire_as_of_ms is not None and settings.mode != MODE_FILES:
        raise ValueError("Live stores are not purged by the stream; give them a retention of their own and leave expire_as_of_ms out")
    cache = IncrementalCache(spark, f"{settings.root}/geocode_cache")
    cache.initialize(imported_cache)

    def run(batch: DataFrame, batch_id: int) -> None:
        with lookups_removed_after(spark):
            process_batch(spark, batch, batch_id, settings, cache)
        if settings.expire_as_of_ms is not None:
            expire_stores(spark, settings.sinks, settings.root, settings.expire_as_of_ms)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
