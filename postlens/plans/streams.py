"""Streaming jobs over a folder of input tables.

Each job reads `post_messages` of the folder as a file stream, runs to the
end of the available data (`availableNow`), and returns its final result
read back from what the stream wrote.  In production the same functions in
`postlens.streaming` run on Kafka with a processing-time trigger (see the
command line in `postlens.__main__`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir, use_scalable_state_store
from postlens.operators.enrich import flatten_valid, tagged_posts
from postlens.operators.parse import parse_messages
from postlens.plans.inputs import inputs_for
from postlens.schemas import POST_COLUMNS
from postlens.sinks.deletions import remove_deleted
from postlens.sinks.retention import DEFAULT_AS_OF_MS
from postlens.sinks.snapshots import publish_snapshot, read_snapshot
from postlens.sinks.stores import read_store_rows, sinks_from_rows
from postlens.sources.messages import read_table_stream
from postlens.streaming.counts import running_topic_counts, watermarked_hourly_counts, with_zero_topics
from postlens.streaming.dedupe import first_arrivals, valid_message_ids
from postlens.streaming.geocode import IncrementalCache
from postlens.streaming.pipeline import StreamSettings, start_enrich_stream

def log_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return read_table_stream(spark, tables_dir, files_per_batch)


def stream_with_retention(
    spark: SparkSession, tables_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS, files_per_batch: int | None = None
) -> DataFrame:
    """Run the enrichment stream and purge its rolling stores after each micro-batch; return every store's rows."""
    return enrich_posts_stream(spark, tables_dir, as_of_ms, files_per_batch)


def enrich_posts_stream(
    spark: SparkSession,
    tables_dir: str,
    expire_as_of_ms: int | None = None,
    files_per_batch: int | None = None,
    honour_deletes: bool = False,
) -> DataFrame:
    """Run the enrichment stream to the end of the log; return every store's rows.

    With `honour_deletes`, no store keeps a post that a delete notice names.
    """
    inp = inputs_for(spark, tables_dir)
    root = new_run_dir(spark, "stream")
    sinks = sinks_from_rows(inp.sinks)
    settings = StreamSettings(
        inp.rules, inp.phrase_words, sinks, inp.gazetteer, root, expire_as_of_ms=expire_as_of_ms, honour_deletes=honour_deletes
    )
    query = start_enrich_stream(
        spark, log_stream(spark, tables_dir, files_per_batch), settings, inp.cache, f"{root}/_checkpoint", available_now=True
    )
    query.awaitTermination()
    if honour_deletes:
        remove_deleted(spark, sinks, root)
    parts = [
        read_store_rows(spark, s, root).select(F.lit(s.name).alias("sink_name"), *POST_COLUMNS)
        for s in sinks
        if s.supported
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def geocode_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the geocode cache across micro-batches; return the final cache."""
    inp = inputs_for(spark, tables_dir)
    root = new_run_dir(spark, "geocode_stream")
    cache = IncrementalCache(spark, f"{root}/geocode_cache")
    cache.initialize(inp.cache)
    rules, words, gazetteer = inp.rules, inp.phrase_words, inp.gazetteer

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).where(F.col("reason").isNull())
        # The batch is read for its buckets and again for its keys; parse it once.
        posts = tagged_posts(flatten_valid(parsed), rules, words).select("profile_key").persist()
        try:
            cache.update(posts, gazetteer, batch_id)
        finally:
            posts.unpersist()

    query = (
        log_stream(spark, tables_dir)
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return cache.final()


def dedupe_stream_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of each post id; later copies are dropped."""
    use_scalable_state_store(spark)
    root = new_run_dir(spark, "dedupe_stream")
    firsts = first_arrivals(valid_message_ids(log_stream(spark, tables_dir)))
    query = (
        firsts.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def topic_counts_running_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running all-time counts per topic, published as a table each micro-batch."""
    inp = inputs_for(spark, tables_dir)
    use_scalable_state_store(spark)
    root = new_run_dir(spark, "running_counts")
    table = f"{root}/table"
    rules = inp.rules

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(spark, table, with_zero_topics(batch, rules).coalesce(1))

    query = (
        running_topic_counts(log_stream(spark, tables_dir), rules)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_snapshot(spark, table)


def topic_counts_watermarked_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly topic counts finalized by a 2-hour lateness watermark."""
    inp = inputs_for(spark, tables_dir)
    use_scalable_state_store(spark)
    root = new_run_dir(spark, "watermarked_counts")
    query = (
        watermarked_hourly_counts(log_stream(spark, tables_dir), inp.rules)
        .writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")
