"""Parsing and validation of raw payloads.

Every payload is parsed exactly once, with an explicit schema.  The parsed
struct travels through a generator (`inline`) so that Catalyst cannot copy the
`from_json` call into each expression that reads one of its fields; the plan
shows a single `JsonToStructs` per message.

Each message gets a `kind` (invalid_json, notice, post) and, for the post
writer, a single `reason` why it cannot become a post row, tested in this
order:

- not_json: the payload is not one JSON object (empty, truncated, `null`, an
  array, or an object followed by anything else);
- not_post: the object has neither a `text` nor a `user` key (delete and
  limit notices);
- bad_timestamp: `timestamp_ms` missing, not decimal digits, or outside
  0..253402300799999;
- missing_field: a required field is absent, null or of the wrong kind;
- out_of_range: an integer count does not fit in 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.json import STRICT, is_boolean, is_integer, is_one_value, kind, text_at
from postlens.functions.text import resolve_text
from postlens.functions.time import epoch_ms_from_text
from postlens.schemas import POST_JSON_SCHEMA

KIND_INVALID_JSON = "invalid_json"
KIND_NOTICE = "notice"
KIND_POST = "post"

REASON_NOT_JSON = "not_json"
REASON_NOT_POST = "not_post"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_MISSING_FIELD = "missing_field"
REASON_OUT_OF_RANGE = "out_of_range"
REASONS = [
    REASON_NOT_JSON,
    REASON_NOT_POST,
    REASON_BAD_TIMESTAMP,
    REASON_MISSING_FIELD,
    REASON_OUT_OF_RANGE,
]

def _fits_int(value: Column) -> Column:
    return F.try_variant_get(value, "$", "int").isNotNull()


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add `p`, the parsed payload, and the message classification columns.

    Adds: p (struct), is_object, kind, post_id, timestamp_text, ts_ms, reason.
    The struct is only trusted when the parse had no error (`typed`); the rare
    payload that is a JSON object but holds a field of an unexpected container
    type is classified from its key list instead.
    """
    parsed = messages.select(
        "*",
        F.inline(
            F.array(
                F.struct(F.from_json("value", POST_JSON_SCHEMA, STRICT).alias("p"))
            )
        ),
    )
    p = F.col("p")
    corrupt = p["_corrupt_record"]
    typed = p.isNotNull() & corrupt.isNull()
    # Keys are only listed for payloads whose typed parse failed or that look
    # like notices, so the common path parses each payload once.
    is_object = (
        F.when(p.isNull() | ~is_one_value(F.col("value")), F.lit(False))
        .when(corrupt.isNull(), F.lit(True))
        .otherwise(F.coalesce(kind(F.try_parse_json("value")).startswith("OBJECT"), F.lit(False)))
    )
    has_post_key = F.when(
        typed & (p["text"].isNotNull() | p["user"].isNotNull()), F.lit(True)
    ).otherwise(
        F.coalesce(
            F.arrays_overlap(F.json_object_keys("value"), F.array(F.lit("text"), F.lit("user"))),
            F.lit(False),
        )
    )
    staged = parsed.select(
        "*",
        typed.alias("typed"),
        is_object.alias("is_object"),
    ).select(
        "*",
        F.when(~F.col("is_object"), F.lit(KIND_INVALID_JSON))
        .when(~has_post_key, F.lit(KIND_NOTICE))
        .otherwise(F.lit(KIND_POST))
        .alias("kind"),
        F.when(F.col("is_object") & F.col("typed"), p["id"])
        .when(F.col("is_object"), F.get_json_object("value", "$.id"))
        .alias("post_id"),
        F.when(F.col("is_object") & F.col("typed"), p["timestamp_ms"])
        .when(F.col("is_object"), F.get_json_object("value", "$.timestamp_ms"))
        .alias("timestamp_text"),
    )
    ts_ms = epoch_ms_from_text(F.col("timestamp_text"))
    return staged.select("*", ts_ms.alias("ts_ms")).select(
        "*", _reason(F.col("p")).alias("reason")
    )


def _reason(p: Column) -> Column:
    user, entities = p["user"], p["entities"]
    counts = {
        "$.retweet_count": p["retweet_count"],
        "$.favorite_count": p["favorite_count"],
        "$.user.followers_count": user["followers_count"],
        "$.user.friends_count": user["friends_count"],
    }
    missing = (
        ~F.col("typed")
        | ~F.coalesce(p["id"].rlike(r"^[0-9]+\z"), F.lit(False))
        | resolve_text(p).isNull()
        | text_at(p["source"]).isNull()
        | entities["hashtags"].isNull()
        | entities["user_mentions"].isNull()
        | text_at(user["screen_name"]).isNull()
        | ~is_boolean(user["verified"])
        | ~is_boolean(user["geo_enabled"])
    )
    out_of_range = F.lit(False)
    for path, count in counts.items():
        # An integer of more than 38 digits arrives as a double; its own text tells it from a fraction.
        endless = (kind(count) == "DOUBLE") & F.get_json_object("value", path).rlike(r"^-?[0-9]+\z")
        missing = missing | ~(is_integer(count) | F.coalesce(endless, F.lit(False)))
        out_of_range = out_of_range | ~_fits_int(count)
    return (
        F.when(F.col("kind") == KIND_INVALID_JSON, F.lit(REASON_NOT_JSON))
        .when(F.col("kind") == KIND_NOTICE, F.lit(REASON_NOT_POST))
        .when(F.col("ts_ms").isNull(), F.lit(REASON_BAD_TIMESTAMP))
        .when(missing, F.lit(REASON_MISSING_FIELD))
        .when(out_of_range, F.lit(REASON_OUT_OF_RANGE))
    )


def deleted_post_ids(notices: DataFrame) -> DataFrame:
    """Ids (digits, each once) of the posts that delete notices name; `notices` are messages rejected as not_post."""
    named = F.get_json_object("value", "$.delete.status.id")
    return notices.where(F.col("reason") == REASON_NOT_POST).select(named.alias("id")).where(F.col("id").rlike(r"^[0-9]+\z")).distinct()


def parse_posts(messages: DataFrame) -> DataFrame:
    """One row per message: its kind, top-level id and timestamp text."""
    return parse_messages(messages).select(
        "kafka_partition",
        "kafka_offset",
        "kind",
        "post_id",
        F.col("timestamp_text").alias("timestamp_ms"),
    )


def conform_posts(messages: DataFrame) -> DataFrame:
    """One row per message: whether it becomes a post row, else why not."""
    return parse_messages(messages).select(
        "kafka_partition",
        "kafka_offset",
        F.col("reason").isNull().alias("valid"),
        "reason",
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The quarantine: every message that cannot become a post, as received."""
    return (
        parse_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("kafka_partition", "kafka_offset", "kafka_ts", "value", "reason")
    )
