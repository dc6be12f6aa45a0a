"""Enrichment: from a parsed message to the typed 20-column post row.

`valid_posts` projects every valid message into flat, typed columns
(resolved text, client class, counts, author, sensitivity, event time, raw
location parts).  `tagged_posts` adds topics and geocoding keys; `post_rows`
selects the 20 public columns in their fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.geo import first_vertex
from postlens.functions.json import text_at
from postlens.functions.source import classify_source
from postlens.functions.text import resolve_text
from postlens.functions.time import utc_string_from_ms
from postlens.functions.text import tokens
from postlens.operators.geocode import with_address_keys
from postlens.operators.parse import parse_messages
from postlens.operators.topics import topics_expression, tracked_expression
from postlens.schemas import PLACE_JSON_SCHEMA, POINT_JSON_SCHEMA, POST_COLUMNS, POST_SCHEMA
from postlens.sources.settings import TopicRule

LOG_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts"]


def _flag(value) -> F.Column:
    """A JSON boolean field (VARIANT) as BOOLEAN; null unless it is true/false."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def _count(value) -> F.Column:
    """A JSON integer field (VARIANT) as INT (validity was checked before)."""
    return F.try_variant_get(value, "$", "int")


def valid_posts(messages: DataFrame) -> DataFrame:
    """Flat typed columns of every valid message, keyed by log position."""
    return flatten_valid(parse_messages(messages).where(F.col("reason").isNull()))


def flatten_valid(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat typed columns of parsed messages (see `parse_messages`).

    Meant for valid messages; other rows get meaningless values.  `keep`
    names extra columns of `parsed` to carry along.
    """
    p = F.col("p")
    user, entities = p["user"], p["entities"]
    flat = parsed.select(
        *LOG_COLUMNS,
        *keep,
        p["id"].alias("id"),
        resolve_text(p).alias("text"),
        text_at(p["source"]).alias("raw_source"),
        _count(p["retweet_count"]).alias("retweet_count"),
        _count(p["favorite_count"]).alias("favorite_count"),
        F.size(entities["hashtags"]).cast("int").alias("hashtags_count"),
        F.size(entities["user_mentions"]).cast("int").alias("user_mentions_count"),
        text_at(user["screen_name"]).alias("user_name"),
        text_at(p["retweeted_status"], "$.user.screen_name").alias("retweeted_user"),
        _count(user["followers_count"]).alias("followers"),
        _count(user["friends_count"]).alias("friends"),
        _flag(user["verified"]).alias("verified"),
        _flag(user["geo_enabled"]).alias("geo_enabled"),
        user["location"].alias("profile_location"),
        p["coordinates"].alias("coordinates_json"),
        p["place"].alias("place_json"),
        F.coalesce(_flag(p["possibly_sensitive"]), F.lit(False)).alias("sensitive"),
        p["lang"].alias("lang"),
        F.col("timestamp_text").alias("timestamp"),
        "ts_ms",
    )
    # Points and place boxes are optional: parse their small JSON fragments
    # separately, so a malformed one only loses that location.
    located = flat.select(
        "*",
        F.from_json("coordinates_json", POINT_JSON_SCHEMA)["coordinates"].alias("point"),
        first_vertex(
            F.from_json("place_json", PLACE_JSON_SCHEMA)["bounding_box"]["coordinates"]
        ).alias("vertex"),
    ).drop("coordinates_json", "place_json")
    return located.select(
        "*",
        classify_source(F.col("raw_source")).alias("source"),
        utc_string_from_ms(F.col("ts_ms")).alias("date"),
    ).drop("raw_source")


def with_topics(posts: DataFrame, rules: list[TopicRule]) -> DataFrame:
    return posts.withColumn("topics", topics_expression(F.lower(F.col("text")), rules))


def tagged_posts(
    posts: DataFrame, rules: list[TopicRule], phrase_words: list[list[str]]
) -> DataFrame:
    """Add topics, the phrase-tracking flag and the geocoding keys.

    Everything here is per row, so it runs in the same stage as the parse.
    """
    tagged = with_topics(posts, rules).withColumn(
        "tracked", tracked_expression(tokens(F.col("text")), phrase_words)
    )
    return with_address_keys(tagged)


def post_rows(enriched: DataFrame) -> DataFrame:
    """The 20 public columns, in their fixed order and with their declared types."""
    cols = []
    for field in POST_SCHEMA.fields:
        col = F.col(field.name)
        if not field.dataType.typeName() == "array":
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return enriched.select(*cols)


def check_post_schema(posts: DataFrame) -> DataFrame:
    """Fail fast unless `posts` has the 20 public columns with their types.

    A schema check on the plan only (no job): names, order and data types
    must equal the declared post schema.  Nullability is guaranteed by the
    conformance rules, which reject any message missing a required field.
    """
    got = [(f.name, f.dataType.simpleString()) for f in posts.select(*POST_COLUMNS).schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in POST_SCHEMA.fields]
    if got != want:
        raise ValueError(f"post rows do not match the post schema: {got} != {want}")
    return posts


__all__ = ["valid_posts", "post_rows", "check_post_schema", "POST_COLUMNS", "LOG_COLUMNS"]
