"""Loading a folder of input tables once and staging the parsed log.

The raw log is the only large text input, and parsing it is the expensive
step.  `Inputs.staged` parses it once per session and writes a columnar
staging table (partitioned by `valid`) under the shared work folder; every
job then reads only the columns it needs from there, so no plan ever parses
the same payload twice and a lost executor recomputes from the staged files,
not from the raw log.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import parse_tasks, work_dir
from postlens.operators.archive import current_posts
from postlens.operators.enrich import LOG_COLUMNS, flatten_valid, tagged_posts
from postlens.operators.geocode import import_cache, locate
from postlens.operators.parse import parse_messages
from postlens.operators.topics import phrase_words
from postlens.schemas import POST_COLUMNS, TABLE_SCHEMAS
from postlens.sinks.archive import with_day, write_by_day
from postlens.sinks.files import file_versions
from postlens.sources.messages import read_post_messages, spread_for_parsing
from postlens.sources.settings import (
    TopicRule,
    collect_sinks,
    collect_topic_rules,
    load_topic_rules,
)
from postlens.sources.tables import read_table, table_path

# Columns of a valid post row before geolocation.
FLAT_COLUMNS = [
    "id",
    "text",
    "topics",
    "tracked",
    "source",
    "retweet_count",
    "favorite_count",
    "hashtags_count",
    "user_mentions_count",
    "user_name",
    "retweeted_user",
    "followers",
    "friends",
    "verified",
    "geo_enabled",
    "profile_location",
    "address_key",
    "profile_key",
    "point",
    "vertex",
    "sensitive",
    "lang",
    "timestamp",
    "ts_ms",
    "date",
]

# Columns of an enriched post kept for downstream jobs beyond the 20 public ones.
INTERNAL_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "ts_ms",
    "method",
    "retweeted_user",
    "tracked",
    "address_key",
    "profile_key",
    "profile_location",
    "point",
    "vertex",
    "geo_lon",
    "geo_lat",
    "hit",
    "negative_hit",
]

_STAGED: dict[tuple, str] = {}


def stage_log(
    messages: DataFrame, rules: list[TopicRule], words: list[list[str]], path: str, tasks: int | None = None
) -> None:
    """Parse, validate, flatten and tag the log in one pass; write it to `path`.

    Valid rows carry the flat post columns; rejected rows carry the payload
    and the reason, for the quarantine.
    """
    parsed = parse_messages(spread_for_parsing(messages, tasks))
    keep = ("kind", "post_id", "timestamp_text", "reason", "value")
    flat = tagged_posts(flatten_valid(parsed, keep=keep), rules, words)
    valid = F.col("reason").isNull()
    staged = flat.select(
        *LOG_COLUMNS,
        "kind",
        "post_id",
        "timestamp_text",
        "reason",
        F.when(~valid, F.col("value")).alias("value"),
        *[F.when(valid, F.col(c)).alias(c) for c in FLAT_COLUMNS],
        valid.alias("valid"),
    )
    staged.write.mode("overwrite").partitionBy("valid").parquet(path)


@dataclass
class Inputs:
    """The input tables of one folder, with the parsed log staged once."""

    spark: SparkSession
    tables_dir: str

    @cached_property
    def rules_df(self) -> DataFrame:
        return load_topic_rules(self.spark, self.tables_dir)

    @cached_property
    def rules(self) -> list[TopicRule]:
        return collect_topic_rules(self.rules_df)

    @cached_property
    def next_rules(self) -> list[TopicRule]:
        """The revised rules that are to replace `rules`."""
        return collect_topic_rules(self.table("topic_rules_next"))

    @cached_property
    def phrase_words(self) -> list[list[str]]:
        return phrase_words(self.rules)

    @cached_property
    def sinks(self) -> list[dict]:
        return collect_sinks(self.spark, self.tables_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def messages(self) -> DataFrame:
        return read_post_messages(self.spark, self.tables_dir)

    @property
    def cache(self) -> DataFrame:
        """The typed geocode cache imported from the dump."""
        return import_cache(self.table("geocode_cache"))

    @property
    def gazetteer(self) -> DataFrame:
        return self.table("gazetteer")

    def _materialized(self, name: str, tables: tuple[str, ...], write: Callable[[str], None]) -> DataFrame:
        """Write a derived table once per session and input version; read it back."""
        key = (
            self.spark.sparkContext.applicationId,
            name,
            tuple(file_versions(self.spark, table_path(self.tables_dir, t)) for t in tables),
            tuple(self.rules),
        )
        path = _STAGED.get(key)
        if path is None:
            path = f"{work_dir(self.spark)}/staging/{name}-{abs(hash(key)):x}"
            write(path)
            _STAGED[key] = path
        return self.spark.read.parquet(path)

    @cached_property
    def staged(self) -> DataFrame:
        """The staged log: every message, parsed once (see `stage_log`)."""
        staged = self._materialized(
            "log",
            ("post_messages",),
            lambda path: stage_log(self.messages, self.rules, self.phrase_words, path, parse_tasks(self.spark)),
        )
        return staged.withColumn("valid", F.col("valid").cast("boolean"))

    @property
    def parsed(self) -> DataFrame:
        """Classification of every message: kind, post_id, reason."""
        return self.staged.select(
            *LOG_COLUMNS, "kind", "post_id", "timestamp_text", "reason", "valid"
        )

    @property
    def valid_posts(self) -> DataFrame:
        return self.staged.where(F.col("valid")).select(*LOG_COLUMNS, *FLAT_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        return self.staged.where(~F.col("valid")).select(
            "kafka_partition", "kafka_offset", "kafka_ts", "value", "reason"
        )

    def locate_posts(self, posts: DataFrame | None = None) -> DataFrame:
        """Every valid message, or those of them given, as a located post row (computed, not stored)."""
        valid = self.valid_posts
        located = locate(valid if posts is None else posts, self.cache, self.gazetteer, keyed=valid)
        return located.select(*POST_COLUMNS, *[c for c in INTERNAL_COLUMNS if c not in POST_COLUMNS])

    @cached_property
    def enriched(self) -> DataFrame:
        """Every valid message as a located post row, with internal columns.

        Located once per session and input version and stored, so reports do
        not repeat the geocoding joins.
        """
        return self._materialized(
            "enriched",
            ("post_messages", "geocode_cache", "gazetteer"),
            lambda path: write_by_day(self.locate_posts(), path, all_columns=True),
        )

    @cached_property
    def current(self) -> DataFrame:
        """Current version of each post id (latest received), stored once.

        Picked from the staged log before they are located, so reports over
        current posts need no located copy of the whole log.  Nearly all reports
        read every day, so the rows are stored as they come, and not shuffled
        once more to be ordered by day.
        """

        def write(path: str) -> None:
            located = self.locate_posts(current_posts(self.valid_posts))
            with_day(located.withColumn("ts_ms", F.col("timestamp").cast("bigint"))).write.mode("overwrite").parquet(path)

        return self._materialized("current", ("post_messages", "geocode_cache", "gazetteer"), write)


_INPUTS: dict[tuple, tuple[tuple, Inputs]] = {}


def inputs_for(spark: SparkSession, tables_dir: str) -> Inputs:
    """Shared `Inputs` per session and folder, made anew when a file of any table has changed.

    Every job asks here first, so messages that were appended to the log, and
    new rules, show in the next result.
    """
    folder = tables_dir.rstrip("/")
    key = (spark.sparkContext.applicationId, id(spark), folder)
    versions = tuple(file_versions(spark, table_path(folder, name)) for name in TABLE_SCHEMAS)
    known, found = _INPUTS.get(key, (None, None))
    if found is None or known != versions:
        found = Inputs(spark, folder)
        _INPUTS[key] = (versions, found)
    return found
