"""Streaming topic counts: running totals and watermarked hourly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import resolve_text
from postlens.functions.time import HOUR_MS, ms_from_utc, utc_from_ms
from postlens.operators.parse import parse_messages
from postlens.operators.topics import topics_expression
from postlens.sources.settings import TopicRule

# Event times may run ahead of the broker's clock by this much.
MOST_AHEAD_MS = HOUR_MS


def tagged_messages(messages: DataFrame, rules: list[TopicRule]) -> DataFrame:
    """Valid messages with their topics and event time (no geolocation needed)."""
    parsed = parse_messages(messages).where(F.col("reason").isNull())
    text = resolve_text(F.col("p"))
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "ts_ms",
        topics_expression(F.lower(text), rules).alias("topics"),
    )


def running_topic_counts(messages: DataFrame, rules: list[TopicRule]) -> DataFrame:
    """All-time messages per topic; the aggregation state is checkpointed.

    Run in `complete` (or `update`) output mode; each micro-batch emits the
    new totals, one row per topic seen so far.
    """
    tagged = tagged_messages(messages, rules)
    return tagged.select(F.explode("topics").alias("topic")).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages")
    )


def with_zero_topics(counts: DataFrame, rules: list[TopicRule]) -> DataFrame:
    """Every rule name, with 0 for names not counted yet."""
    spark = counts.sparkSession
    names = list(dict.fromkeys(r.name for r in sorted(rules, key=lambda r: r.rule_order)))
    all_names = spark.createDataFrame([(n,) for n in names], "topic string")
    return all_names.join(F.broadcast(counts), "topic", "left").select(
        "topic", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")
    )


def watermarked_hourly_counts(messages: DataFrame, rules: list[TopicRule], lateness: str = "2 hours") -> DataFrame:
    """Hourly topic counts by event time, finalized once the watermark passes.

    Posts whose event time is older than the watermark (the latest event time
    seen minus `lateness`) when they arrive are dropped; an hour is emitted
    once, when no more posts can change it (append mode).  A post dated more
    than `MOST_AHEAD_MS` after its own arrival has a wrong clock: it counts in
    the hour it arrived in, so it cannot push the watermark past all others.
    """
    tagged = tagged_messages(messages, rules)
    arrived = ms_from_utc(F.col("kafka_ts"))
    event_ms = F.when(F.col("ts_ms") > arrived + MOST_AHEAD_MS, arrived).otherwise(F.col("ts_ms"))
    events = tagged.select(F.timestamp_millis(event_ms).alias("event_time"), F.explode("topics").alias("topic"))
    windowed = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "topic")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    start_ms = F.unix_millis(F.col("window.start"))
    return windowed.select(utc_from_ms(start_ms).alias("hour_start"), "topic", "posts")


