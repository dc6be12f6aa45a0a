"""Influence in the retweet network: an author counts by how influential those are who retweet them.

Influence follows the links of a reader who goes from an author to one whom
they retweet, and starts anew at any author now and then, always after an
author who retweets nobody.  It is solved without that last rule, and then
scaled to a sum of 1, which gives the same shares: authors who retweet nobody
then need no special care in each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.sinks.files import remove_own

#: Share of an author's influence that goes on to those whom they retweet.
PASSED_ON = 0.85

#: No author's influence is off by a larger share of itself.
MOST_ERROR = 2e-4


def retweet_links(posts: DataFrame) -> DataFrame:
    """Who retweets whom, and which share of their retweets that is; retweets of oneself do not count."""
    linked = posts.where((F.col("retweeted_user") != "") & (F.col("retweeted_user") != F.col("user_name")))
    counts = linked.groupBy("user_name", "retweeted_user").agg(F.count("*").alias("n"))
    totals = counts.groupBy("user_name").agg(F.sum("n").alias("total"))
    return counts.join(totals, "user_name").select("user_name", "retweeted_user", (F.col("n") / F.col("total")).alias("share"))


def author_influence(posts: DataFrame) -> DataFrame:
    """Every author of a post and every retweeted one with their influence; all add up to 1.

    `posts` needs user_name and retweeted_user.  Each step passes on what the
    step before added, and only to authors that are retweeted.  What all later
    steps can add to anyone is known from what is still on its way, so the
    steps end when that is too little to matter.

    The links are dealt by who retweets once, and stay so for all steps.
    """
    spark, folder = posts.sparkSession, new_run_dir(posts.sparkSession, "influence")
    retweet_links(posts).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    # Only authors who retweet someone pass anything on.
    readers = links.select("user_name").distinct()
    added = readers.select("user_name", F.lit(1.0).alias("added"), F.lit(True).alias("passes_on"))
    passes_on = readers.select(F.col("user_name").alias("retweeted_user"), F.lit(True).alias("passes_on"))
    dealt = links.join(passes_on, "retweeted_user", "left").select("user_name", "retweeted_user", "share", F.coalesce("passes_on", F.lit(False)).alias("passes_on"))
    dealt = dealt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_name").sortWithinPartitions("user_name").persist()
    step, moving = 0, float("inf")
    try:
        while moving * PASSED_ON / (1 - PASSED_ON) > MOST_ERROR:
            received = dealt.join(added.where("passes_on").select("user_name", "added"), "user_name")
            received = received.groupBy(F.col("retweeted_user").alias("user_name"), "passes_on")
            received = received.agg((PASSED_ON * F.sum(F.col("share") * F.col("added"))).alias("added"))
            received.write.parquet(f"{folder}/added/step={step}")
            added = spark.read.parquet(f"{folder}/added/step={step}")
            moving = added.where("passes_on").agg(F.sum("added")).first()[0] or 0.0
            step += 1
    finally:
        dealt.unpersist()
    own = posts.select("user_name").union(links.select("retweeted_user")).distinct().withColumn("added", F.lit(1.0))
    every = own.unionByName(spark.read.schema("user_name string, added double").parquet(f"{folder}/added").drop("step"))
    every.groupBy("user_name").agg(F.sum("added").alias("influence")).write.parquet(f"{folder}/influence")
    remove_own(spark, f"{folder}/added")
    found = spark.read.parquet(f"{folder}/influence")
    total = found.select(F.sum("influence")).scalar()
    return found.select("user_name", (F.col("influence") / total).alias("influence"))
