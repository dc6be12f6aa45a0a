"""Settings read once at start-up: topic rules and the sink registry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import TOKEN_SEPARATOR
from postlens.sources.tables import read_table

# Engines the post writer can write to.  Anything else in the registry (the
# geocode cache's key-value store, for instance) is skipped by writers.
SUPPORTED_ENGINES = ("elasticsearch", "mongo", "parquet")


@dataclass(frozen=True)
class TopicRule:
    rule_order: int
    name: str
    topics: tuple[str, ...]
    keywords: tuple[str, ...]
    # Lowered words of each phrase in `topics`, split by Spark itself.
    topic_words: tuple[tuple[str, ...], ...] = ()


def load_topic_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic rules exactly as stored, ordered by `rule_order`."""
    rules = read_table(spark, tables_dir, "topic_rules")
    return rules.select("rule_order", "name", "topics", "keywords").orderBy("rule_order")


def collect_topic_rules(rules: DataFrame) -> list[TopicRule]:
    """Bring the (small) rule table to the Spark driver, in tagging order."""
    words = F.transform(
        F.coalesce(F.col("topics"), F.array().cast("array<string>")),
        lambda p: F.array_remove(F.split(F.lower(p), TOKEN_SEPARATOR), F.lit("")),
    )
    rows = (
        rules.select("rule_order", "name", "topics", "keywords", words.alias("topic_words"))
        .orderBy("rule_order")
        .collect()
    )
    return [
        TopicRule(
            r["rule_order"],
            r["name"],
            tuple(r["topics"] or ()),
            tuple(r["keywords"] or ()),
            tuple(tuple(w for w in (ws or []) if w is not None) for ws in (r["topic_words"] or [])),
        )
        for r in rows
    ]


def load_sink_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry entry with a `supported` flag for the post writer.

    Connection details stay in the registry table; secrets never do: writers
    read them from the environment when they open a connection.
    """
    registry = read_table(spark, tables_dir, "sink_registry")
    return registry.select(
        "name",
        "engine",
        "time_minutes",
        F.col("engine").isin(*SUPPORTED_ENGINES).alias("supported"),
    )


def collect_sinks(spark: SparkSession, tables_dir: str) -> list[dict]:
    """Full registry rows as dictionaries, for the writers."""
    return [r.asDict() for r in read_table(spark, tables_dir, "sink_registry").orderBy("name").collect()]


def track_phrases(rules: DataFrame) -> DataFrame:
    """One row per element of every rule's `topics` list, with its position."""
    return rules.select(
        "rule_order", F.posexplode("topics").alias("pos", "phrase")
    ).select("rule_order", F.col("pos").cast("int").alias("pos"), "phrase")
