"""Move stored posts when an address turns out to lie elsewhere, or nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.functions.geo import point_or_null
from postlens.operators.geocode import key_counts, update_cache
from postlens.operators.joins import attach_by_key
from postlens.sinks.day_store import read_days, replace_days


def _moves(posts: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Posts placed by an address of the replies whose point differs from the stored one."""
    asked = replies.where("cacheable").select("address_key").distinct()
    points = update_cache(cache.join(asked, "address_key", "left_semi"), replies)
    point = point_or_null(F.col("lon"), F.col("lat"))
    known = points.join(asked, "address_key", "left_semi").select("address_key", point.alias("place"), F.lit(True).alias("known"))
    placed = posts.where(F.col("profile_key").isNotNull()).select("id", "date", "profile_key", "longitude", "latitude")
    per_key = key_counts(placed, "profile_key").join(known, "address_key").withColumnRenamed("address_key", "profile_key")
    found = attach_by_key(placed, "profile_key", per_key, ["id"]).where("known")
    lon, lat = F.get("place", 0), F.get("place", 1)
    differs = ~(lon.eqNullSafe(F.col("longitude")) & lat.eqNullSafe(F.col("latitude")))
    return found.where(differs).select(
        "id", F.substring("date", 1, 10).alias("day"), "place",
        F.col("longitude").alias("old_longitude"), F.col("latitude").alias("old_latitude"),
        lon.alias("longitude"), lat.alias("latitude"),
    )


def relocate_posts(spark: SparkSession, store: str, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Apply geocoder replies (see `extract_geocodes`) to a day store of posts; returns the posts that moved.

    The store has one row for each id, with `profile_key`, the address by which
    a post is placed, or null if it has a place of its own.  Only days with a
    moved post are written, and they change together.  The same replies again
    move nothing.
    """
    path = new_run_dir(spark, "moves")
    _moves(read_days(spark, store), cache, replies).write.parquet(path)
    moves = spark.read.parquet(path)
    days = [r.day for r in moves.select("day").distinct().collect()]
    if days:
        rows = read_days(spark, store, days)
        new = moves.select("id", F.struct("place", "longitude", "latitude").alias("new"))
        joined = rows.join(new, "id", "left")
        moved = F.col("new").isNotNull()
        changed = {"location": "place", "longitude": "longitude", "latitude": "latitude"}
        columns = [F.when(moved, F.col(f"new.{changed[c]}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in rows.columns]
        replace_days(spark, store, joined.select(*columns))
    return moves.select("id", "old_longitude", "old_latitude", "longitude", "latitude")
