"""Geolocation: address keys, the geocode cache and location resolution.

A post is placed by its exact point, else by the first vertex of its place
box, else by geocoding its author's profile location.  Profile locations are
normalized into keys, looked up in the cache (a table of key -> point, where
null coordinates record "known to have no location"), and keys the cache lacks
are resolved against a gazetteer or from logged geocoder replies.

Every lookup resolves each distinct key once and attaches the result to the
posts with `attach_by_key`, so popular keys never overload one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.geo import haversine_km, point_or_null
from postlens.functions.json import STRICT, is_number, is_one_value, kind
from postlens.functions.text import is_blank, normalize_address
from postlens.operators.archive import group_by_hashed_key
from postlens.operators.joins import attach_by_key
from postlens.schemas import GEOCODER_REPLY_SCHEMA

METHOD_POINT = "point"
METHOD_PLACE = "place"
METHOD_PROFILE = "profile"
METHOD_NONE = "none"
METHODS = [METHOD_POINT, METHOD_PLACE, METHOD_PROFILE, METHOD_NONE]

_SALT = ["kafka_partition", "kafka_offset"]

_REPLY_PARSE_SCHEMA = T.StructType(
    GEOCODER_REPLY_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())]
)


# -- keys -------------------------------------------------------------------------


def normalize_addresses(posts: DataFrame) -> DataFrame:
    """One row per distinct non-null profile location, with its key."""
    locations = posts.where(F.col("profile_location").isNotNull()).select(
        F.col("profile_location").alias("location")
    ).distinct()
    key = normalize_address(F.col("location"))
    return locations.select("location", key.alias("address_key")).select(
        "location", "address_key", is_blank(F.col("address_key")).alias("blank")
    )


def with_address_keys(posts: DataFrame) -> DataFrame:
    """Add `address_key` (any profile location) and `profile_key`.

    `profile_key` is only set for posts that need profile geocoding: no
    point, no place vertex, a profile location and a non-blank key.
    """
    key = normalize_address(F.col("profile_location"))
    staged = posts.withColumn("address_key", key)
    needs_profile = (
        F.col("point").isNull()
        & F.col("vertex").isNull()
        & F.col("profile_location").isNotNull()
        & ~is_blank(F.col("address_key"))
    )
    return staged.withColumn("profile_key", F.when(needs_profile, F.col("address_key")))


# -- cache ------------------------------------------------------------------------


def import_cache(dump: DataFrame) -> DataFrame:
    """Typed cache from the key/value dump.

    A value that is a JSON array of exactly two numbers gives lon and lat;
    anything else (`[None, None]`, `None`, blank) is a negative entry.
    """
    arr = F.from_json(F.col("value"), T.ArrayType(T.VariantType()), STRICT)
    staged = dump.select(F.col("key").alias("address_key"), F.when(is_one_value(F.col("value")), arr).alias("arr"))
    lon, lat = (F.get(F.col("arr"), i) for i in range(2))
    ok = (F.size("arr") == 2) & is_number(lon) & is_number(lat)
    return staged.select(
        "address_key",
        F.when(ok, F.try_variant_get(lon, "$", "double")).alias("lon"),
        F.when(ok, F.try_variant_get(lat, "$", "double")).alias("lat"),
    )


def extract_geocodes(responses: DataFrame) -> DataFrame:
    """Positive, negative or uncacheable result of each logged geocoder reply.

    A body that is not a JSON object is uncacheable.  Status `OK` with at
    least one result takes the first result's point; any other object
    (another status, or `OK` without results) is a cacheable negative.
    """
    parsed = responses.select(
        "address_key",
        "requested_at",
        "body",
        F.inline(
            F.array(
                F.struct(
                    F.from_json(
                        "body",
                        _REPLY_PARSE_SCHEMA,
                        STRICT,
                    ).alias("r")
                )
            )
        ),
    )
    r = F.col("r")
    one = is_one_value(F.col("body"))
    typed = one & r.isNotNull() & r["_corrupt_record"].isNull()
    is_object = F.when(r.isNull() | ~one, F.lit(False)).when(typed, F.lit(True)).otherwise(
        F.coalesce(kind(F.try_parse_json("body")).startswith("OBJECT"), F.lit(False))
    )
    first = F.get(r["results"], 0)["geometry"]["location"]
    positive = typed & (r["status"] == "OK") & (F.size(r["results"]) > 0)
    return parsed.select(
        "address_key",
        "requested_at",
        F.when(positive, first["lng"]).cast("double").alias("lon"),
        F.when(positive, first["lat"]).cast("double").alias("lat"),
        is_object.alias("cacheable"),
    )


def update_cache(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Upsert cacheable replies into the cache; each key keeps its newest entry.

    Cache rows are older than any reply.  Among replies with the same key and
    time a negative wins, then the smaller lon, then the smaller lat.  The
    choice is an aggregate (`max_by`), computed partially on each task, so a
    key with many replies costs one row per task in the shuffle.
    """
    entries = cache.select(
        "address_key",
        "lon",
        "lat",
        F.lit(0).alias("src"),
        F.lit(None).cast("timestamp_ntz").alias("at"),
    ).unionByName(
        replies.where(F.col("cacheable")).select(
            "address_key",
            "lon",
            "lat",
            F.lit(1).alias("src"),
            F.col("requested_at").alias("at"),
        )
    )
    negative = F.col("lon").isNull() | F.col("lat").isNull()
    rank = F.struct(
        F.col("src"),
        F.col("at"),
        negative.cast("int"),
        F.coalesce(-F.col("lon"), F.lit(0.0)),
        F.coalesce(-F.col("lat"), F.lit(0.0)),
    )
    newest = F.max_by(
        F.struct(
            F.when(~negative, F.col("lon")).alias("lon"),
            F.when(~negative, F.col("lat")).alias("lat"),
        ),
        rank,
    )
    return group_by_hashed_key(entries, "address_key").agg(newest.alias("v")).select(
        "address_key", "v.lon", "v.lat"
    )


# -- lookups ----------------------------------------------------------------------


def resolve_keys(keys: DataFrame, cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Geocode each key once: the cache first, else the gazetteer.

    `keys` holds `address_key` and `rows`.  Adds hit, negative_hit, found and
    the chosen geo_lon, geo_lat (null for negatives and unknown addresses).
    """
    c = cache.select(
        "address_key",
        F.lit(True).alias("hit"),
        F.col("lon").alias("cache_lon"),
        F.col("lat").alias("cache_lat"),
    )
    g = gazetteer.select(
        "address_key",
        F.lit(True).alias("found"),
        F.col("lon").alias("gaz_lon"),
        F.col("lat").alias("gaz_lat"),
    )
    joined = keys.join(c, "address_key", "left").join(g, "address_key", "left")
    hit = F.coalesce(F.col("hit"), F.lit(False))
    return joined.select(
        "address_key",
        "rows",
        hit.alias("hit"),
        (hit & (F.col("cache_lon").isNull() | F.col("cache_lat").isNull())).alias("negative_hit"),
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        F.when(hit, F.col("cache_lon")).otherwise(F.col("gaz_lon")).alias("geo_lon"),
        F.when(hit, F.col("cache_lat")).otherwise(F.col("gaz_lat")).alias("geo_lat"),
    )


def key_counts(posts: DataFrame, key: str) -> DataFrame:
    """Rows per non-null key, as `address_key`, `rows`."""
    return (
        posts.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("address_key"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def geocode_profiles(posts: DataFrame, cache: DataFrame, gazetteer: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """Attach geo_lon, geo_lat, hit and negative_hit for `profile_key`.

    `keyed` are rows with at least the keys of `posts`, for posts that are
    costly to compute: their keys are then counted there.
    """
    resolved = resolve_keys(key_counts(posts if keyed is None else keyed, "profile_key"), cache, gazetteer)
    per_key = resolved.select(
        F.col("address_key").alias("profile_key"),
        "rows",
        "geo_lon",
        "geo_lat",
        "hit",
        "negative_hit",
    )
    return attach_by_key(posts, "profile_key", per_key, _SALT)


def lookup_locations(posts: DataFrame, cache: DataFrame) -> DataFrame:
    """Cache lookup of every post's normalized profile location."""
    c = cache.select(
        "address_key",
        F.lit(True).alias("hit"),
        F.col("lon").alias("geo_lon"),
        F.col("lat").alias("geo_lat"),
    )
    per_key = key_counts(posts, "address_key").join(c, "address_key", "left")
    attached = attach_by_key(posts, "address_key", per_key, _SALT)
    return attached.select(
        "kafka_partition",
        "kafka_offset",
        "address_key",
        F.coalesce(F.col("hit"), F.lit(False)).alias("hit"),
        "geo_lon",
        "geo_lat",
    )


def cache_misses(posts: DataFrame, cache: DataFrame) -> DataFrame:
    """Keys of profile-only posts that the cache lacks, with their post counts."""
    counts = key_counts(posts, "profile_key")
    return counts.join(cache.select("address_key"), "address_key", "left_anti").select(
        "address_key", F.col("rows").alias("posts")
    )


def cache_hit_rate(posts: DataFrame, cache: DataFrame) -> DataFrame:
    """How often profile geocoding is served by the cache.

    Lookups are profile-only posts with a non-blank key.  Posts are first
    counted per key (partial aggregation), so the join with the cache and
    the final sums see one row per key, never one per post.
    """
    c = cache.select(
        "address_key",
        F.lit(True).alias("hit"),
        (F.col("lon").isNull() | F.col("lat").isNull()).alias("negative"),
    )
    per_key = key_counts(posts, "profile_key").join(c, "address_key", "left")
    hit = F.coalesce(F.col("hit"), F.lit(False))
    totals = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("lookups"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(hit, F.col("rows"))), F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce(F.sum(F.when(hit & F.col("negative"), F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("negative_hits"),
    )
    return totals.select(
        "*", F.try_divide(F.col("hits"), F.col("lookups")).cast("double").alias("hit_rate")
    )


def geocode_online(
    misses: DataFrame,
    fetch: Callable[[str], str | None],
    partitions: int | None = None,
) -> DataFrame:
    """Ask an online geocoder about each missing key; return its raw replies.

    `fetch(address_key)` returns the reply body (None on a transport
    failure).  Keys are distinct, so each address is requested once; they
    are spread over `partitions` tasks, which bounds the request rate each
    task sends.  The replies have the shape of the logged geocoder replies
    (address_key, requested_at, body) and go through `extract_geocodes` and
    `update_cache`: a failed request gives an empty body, which is not
    cacheable, so the key is asked again later.
    """
    keys = misses.select("address_key").distinct()
    if partitions:
        keys = keys.repartition(partitions, "address_key")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies, times = [], []
            for key in batch["address_key"]:
                body = fetch(key)
                bodies.append("" if body is None else body)
                times.append(pd.Timestamp.now(tz="UTC").tz_localize(None))
            yield pd.DataFrame(
                {"address_key": batch["address_key"], "requested_at": times, "body": bodies}
            )

    return keys.mapInPandas(ask, "address_key string, requested_at timestamp_ntz, body string")


def http_fetcher(url_template: str, timeout_seconds: float = 10.0) -> Callable[[str], str | None]:
    """A `fetch` for `geocode_online` that sends one HTTP GET per address.

    `url_template` holds `{address}`, replaced by the URL-encoded key.  A
    network error or timeout returns None (not cached, asked again later).
    """

    def fetch(address_key: str) -> str | None:
        from urllib.error import URLError
        from urllib.parse import quote
        from urllib.request import urlopen

        url = url_template.format(address=quote(address_key, safe=""))
        try:
            with urlopen(url, timeout=timeout_seconds) as reply:
                return reply.read().decode("utf-8", errors="replace")
        except (URLError, TimeoutError, OSError):
            return None

    return fetch


def stale_cache_entries(cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Cached positive points that differ from the gazetteer's point for the key.

    Both tables hold one row per key, so this is a plain equi-join (shuffled
    on the key at scale).  One row per differing key: cached and gazetteer
    coordinates and the great-circle distance between them.
    """
    c = cache.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "address_key", F.col("lon").alias("cached_lon"), F.col("lat").alias("cached_lat")
    )
    g = gazetteer.select("address_key", F.col("lon").alias("gazetteer_lon"), F.col("lat").alias("gazetteer_lat"))
    both = c.join(g, "address_key")
    differ = (F.col("cached_lon") != F.col("gazetteer_lon")) | (F.col("cached_lat") != F.col("gazetteer_lat"))
    return both.where(differ).select(
        "address_key",
        "cached_lon",
        "cached_lat",
        "gazetteer_lon",
        "gazetteer_lat",
        haversine_km(
            F.col("cached_lon"), F.col("cached_lat"), F.col("gazetteer_lon"), F.col("gazetteer_lat")
        ).alias("distance_km"),
    )


def geocode_addresses(misses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve missing keys against the gazetteer by exact key."""
    g = gazetteer.select("address_key", F.lit(True).alias("found"), "lon", "lat")
    joined = misses.select("address_key").join(g, "address_key", "left")
    return joined.select(
        "address_key", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "lon", "lat"
    )


# -- location ---------------------------------------------------------------------


def resolved_location() -> Column:
    """Point, else place vertex, else the geocoded profile (zero point nulled)."""
    geocoded = F.when(F.col("profile_key").isNotNull(), point_or_null(F.col("geo_lon"), F.col("geo_lat")))
    return F.coalesce(F.col("point"), F.col("vertex"), geocoded)


def location_method() -> Column:
    return (
        F.when(F.col("point").isNotNull(), F.lit(METHOD_POINT))
        .when(F.col("vertex").isNotNull(), F.lit(METHOD_PLACE))
        .when(F.col("location").isNotNull(), F.lit(METHOD_PROFILE))
        .otherwise(F.lit(METHOD_NONE))
    )


def locate(posts: DataFrame, cache: DataFrame, gazetteer: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """Add location, longitude, latitude and method.

    `posts` carries point, vertex and the keys of `with_address_keys`; for
    `keyed` see `geocode_profiles`.
    """
    geocoded = geocode_profiles(posts, cache, gazetteer, keyed)
    located = geocoded.withColumn("location", resolved_location())
    return located.select(
        "*",
        F.get(F.col("location"), 0).alias("longitude"),
        F.get(F.col("location"), 1).alias("latitude"),
        location_method().alias("method"),
    )


def reject_zero_point(posts: DataFrame, cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Geocoded profile-only posts, with a zero point nulled and the row kept."""
    keyed = posts.where(F.col("profile_key").isNotNull())
    geocoded = geocode_profiles(keyed, cache, gazetteer)
    return geocoded.select(
        "kafka_partition",
        "kafka_offset",
        "geo_lon",
        "geo_lat",
        point_or_null(F.col("geo_lon"), F.col("geo_lat")).alias("location"),
    )
