"""Explicit schemas for every table the engine reads or writes.

Nothing is inferred: the message log, the settings tables, the geocoding
state and the post JSON payload all have a declared shape, so a change in the
upstream data shows up as a rejected message instead of a silently different
column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# -- message log --------------------------------------------------------------

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

# -- post payload ---------------------------------------------------------------
# No field may abort the parse of the whole payload, so nothing is declared
# with a type the value could fail to fit.  The id is a string (a 19-digit id
# stays exact).  Texts, counts and flags are VARIANT: they keep their JSON
# type, so a count given as text ("5"), a text given as a number or a count
# beyond 32 bits is recognised and rejected with the right reason, and an
# optional part of another type is as good as absent.  `coordinates`
# and `place` are optional, so they are kept as raw JSON text and parsed on
# their own: a malformed point then only loses the point, not the post.

POST_JSON_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.VariantType()),
        T.StructField("extended_tweet", T.VariantType()),
        T.StructField("retweeted_status", T.VariantType()),
        T.StructField("source", T.VariantType()),
        T.StructField("retweet_count", T.VariantType()),
        T.StructField("favorite_count", T.VariantType()),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField("hashtags", T.ArrayType(T.StringType())),
                    T.StructField("user_mentions", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("screen_name", T.VariantType()),
                    T.StructField("followers_count", T.VariantType()),
                    T.StructField("friends_count", T.VariantType()),
                    T.StructField("verified", T.VariantType()),
                    T.StructField("geo_enabled", T.VariantType()),
                    T.StructField("location", T.StringType()),
                ]
            ),
        ),
        T.StructField("coordinates", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("possibly_sensitive", T.VariantType()),
        T.StructField("lang", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

POINT_JSON_SCHEMA = T.StructType(
    [T.StructField("coordinates", T.ArrayType(T.DoubleType()))]
)

PLACE_JSON_SCHEMA = T.StructType(
    [
        T.StructField(
            "bounding_box",
            T.StructType(
                [
                    T.StructField(
                        "coordinates",
                        T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))),
                    )
                ]
            ),
        )
    ]
)

GEOCODER_REPLY_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField(
                                        "location",
                                        T.StructType(
                                            [
                                                T.StructField("lat", T.DoubleType()),
                                                T.StructField("lng", T.DoubleType()),
                                            ]
                                        ),
                                    )
                                ]
                            ),
                        )
                    ]
                )
            ),
        ),
    ]
)

# -- enriched post row (the 20 public columns) ------------------------------------

POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("topics", T.ArrayType(T.StringType(), False), False),
        T.StructField("text", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("retweet_count", T.IntegerType(), False),
        T.StructField("favorite_count", T.IntegerType(), False),
        T.StructField("hashtags_count", T.IntegerType(), False),
        T.StructField("user_mentions_count", T.IntegerType(), False),
        T.StructField("user_name", T.StringType(), False),
        T.StructField("followers", T.IntegerType(), False),
        T.StructField("friends", T.IntegerType(), False),
        T.StructField("verified", T.BooleanType(), False),
        T.StructField("geo_enabled", T.BooleanType(), False),
        T.StructField("location", T.ArrayType(T.DoubleType()), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("sensitive", T.BooleanType(), True),
        T.StructField("lang", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), False),
        T.StructField("date", T.StringType(), False),
    ]
)

POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# -- settings -------------------------------------------------------------------

TOPIC_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("keywords", T.ArrayType(T.StringType())),
    ]
)

# The revised rules number their positions with 64 bits.
NEXT_TOPIC_RULES_SCHEMA = T.StructType(
    [T.StructField("rule_order", T.LongType()), *[f for f in TOPIC_RULES_SCHEMA.fields if f.name != "rule_order"]]
)

SINK_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("engine", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("time_minutes", T.IntegerType()),
    ]
)

# -- geocoding state ------------------------------------------------------------

GEOCODE_CACHE_DUMP_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("address_key", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

GEOCODER_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("address_key", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Typed cache: one row per normalized address; null coordinates are a
# negative entry ("known to have no location").
GEOCODE_CACHE_SCHEMA = T.StructType(
    [
        T.StructField("address_key", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "post_messages": MESSAGE_SCHEMA,
    "topic_rules": TOPIC_RULES_SCHEMA,
    "topic_rules_next": NEXT_TOPIC_RULES_SCHEMA,
    "sink_registry": SINK_REGISTRY_SCHEMA,
    "geocode_cache": GEOCODE_CACHE_DUMP_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "geocoder_responses": GEOCODER_RESPONSES_SCHEMA,
}
