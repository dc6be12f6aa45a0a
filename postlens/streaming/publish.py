"""Relaying raw messages to an outgoing topic or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.text import resolve_text, tokens
from postlens.operators.parse import parse_messages
from postlens.operators.topics import tracked_expression
from postlens.sources.messages import spread_for_parsing


def tracked_messages(messages: DataFrame, phrase_words: list[list[str]], tasks: int | None = None) -> DataFrame:
    """Raw messages whose resolved text matches a tracked phrase.

    Any JSON object with a resolved text qualifies, valid post or not;
    notices and unparsable payloads are never forwarded.  `tasks` deals a batch
    input to so many tasks first (see `spread_for_parsing`).
    """
    parsed = parse_messages(spread_for_parsing(messages, tasks))
    text = resolve_text(F.col("p"))
    keep = F.col("is_object") & text.isNotNull() & tracked_expression(tokens(text), phrase_words)
    return parsed.where(keep).select("kafka_partition", "kafka_offset", "value")


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def publish_messages(
    messages: DataFrame,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
) -> None:
    """Send payloads unchanged (UTF-8, no key) to a Kafka topic or a folder.

    The folder keeps each payload byte for byte, with its source position,
    as Parquet: empty payloads and payloads with line breaks survive intact,
    which a line-oriented text file could not guarantee.
    """
    if bootstrap_servers and topic:
        messages.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(
            **kafka_sink_options(bootstrap_servers, topic)
        ).save()
        return
    if path is None:
        raise ValueError("publish_messages needs a folder or a Kafka topic")
    messages.select("kafka_partition", "kafka_offset", "value").write.mode("errorifexists").parquet(path)


def start_relay_stream(
    messages: DataFrame,
    phrase_words: list[list[str]] | None,
    checkpoint: str,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Relay a stream of log messages, all of them or only tracked ones.

    With `phrase_words` (loaded once at start) only messages whose text
    matches a tracked phrase are forwarded; with None every payload is.  The
    sink is a Kafka topic (value only, no key) or a Parquet folder; offsets
    and the file sink's log are checkpointed, so a restart neither skips nor
    repeats a message.
    """
    if phrase_words is None:
        out = messages.select("kafka_partition", "kafka_offset", "value")
    else:
        out = tracked_messages(messages, phrase_words)
    if bootstrap_servers and topic:
        writer = (
            out.select(F.col("value").cast("binary").alias("value"))
            .writeStream.format("kafka")
            .options(**kafka_sink_options(bootstrap_servers, topic))
        )
    elif path:
        writer = out.writeStream.format("parquet").option("path", path)
    else:
        raise ValueError("the relay needs a folder or a Kafka topic")
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
