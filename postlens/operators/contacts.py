"""Place authors on the map by where the people they talk with are.

Places spread from located authors to their contacts, one step further in each
round.  An author is placed as soon as any contact is, so the contacts that
place someone in a round are exactly those placed in the round before: each
round joins only these with the contacts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.functions.json import STRICT, text_at

_PLACED = "user_name string, longitude double, latitude double, contacts bigint"


def mentioned_names(value: Column) -> Column:
    """Screen names that a post's payload mentions, each once."""
    mentions = F.from_json(value, "entities struct<user_mentions: array<variant>>", STRICT)["entities"]["user_mentions"]
    names = F.transform(mentions, lambda mention: text_at(mention, "$.screen_name"))
    return F.array_distinct(F.filter(names, lambda name: name.isNotNull()))


def with_mentions(posts: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `mentions` to posts from the messages that supplied them."""
    key = ["kafka_partition", "kafka_offset"]
    named = messages.select(*key, mentioned_names(F.col("value")).alias("mentions")).where(F.size("mentions") > 0)
    return posts.join(named.dropDuplicates(key), key, "left")


def contact_links(posts: DataFrame) -> DataFrame:
    """Both directions of every pair of different authors of whom one mentions the other, each once."""
    said = posts.select("user_name", F.explode("mentions").alias("contact")).where("user_name != contact").distinct()
    said = said.join(posts.select(F.col("user_name").alias("contact")).distinct(), "contact", "left_semi")
    return said.select("user_name", "contact").union(said.select("contact", "user_name")).distinct()


def _most_frequent_point(counts: DataFrame) -> DataFrame:
    """The point with the highest n of each user_name; ties go to the smaller longitude, then latitude."""
    best = F.min_by(F.struct("longitude", "latitude", "n"), F.struct(-F.col("n"), F.col("longitude"), F.col("latitude")))
    return counts.groupBy("user_name").agg(best.alias("p")).select("user_name", "p.longitude", "p.latitude", F.col("p.n").alias("contacts"))


def place_by_contacts(posts: DataFrame) -> DataFrame:
    """user_name, longitude, latitude, round and contacts of every author whom the rounds place.

    `posts` needs user_name, longitude, latitude and mentions (an array of
    names).  `contacts` counts the contacts that had the author's point before
    that round.  Authors with a located post are not returned, nor are those
    whom no chain of contacts links to one.
    """
    spark, folder = posts.sparkSession, new_run_dir(posts.sparkSession, "contacts")
    point = ["user_name", "longitude", "latitude"]
    located = posts.where("longitude IS NOT NULL AND latitude IS NOT NULL").groupBy(point).agg(F.count("*").alias("n"))
    _most_frequent_point(located).write.parquet(f"{folder}/placed/round=0")
    last = spark.read.schema(_PLACED).parquet(f"{folder}/placed/round=0")
    # Located authors never move, so only links towards the others are needed.
    contact_links(posts).join(last, "user_name", "left_anti").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    turn = 0
    while not last.isEmpty():
        turn += 1
        known = spark.read.schema(_PLACED).parquet(f"{folder}/placed").select("user_name")
        near = links.join(last.select(F.col("user_name").alias("contact"), "longitude", "latitude"), "contact")
        counts = near.groupBy(point).agg(F.count("*").alias("n")).join(known, "user_name", "left_anti")
        _most_frequent_point(counts).write.parquet(f"{folder}/placed/round={turn}")
        last = spark.read.schema(_PLACED).parquet(f"{folder}/placed/round={turn}")
    placed = spark.read.schema(f"{_PLACED}, round int").parquet(f"{folder}/placed")
    return placed.where("round > 0").select(*point, "round", "contacts")
