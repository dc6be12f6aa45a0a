"""How many people spoke about a product in any stretch of time, answered from hourly summaries.

Distinct authors and medians cannot be added up over hours, but sketches of
them can be merged.  `hourly_sketches` is a small table, one row for each hour
and topic however many posts there are; `reach` merges its rows, so no post is
read again for an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import HOUR_MS, truncate_ms, utc_from_ms
from postlens.operators.analytics import by_topic

#: Size of the sketches of authors (2^14 registers: errors of about 0.8 %) and of follower counts (ranks within 0.5 %).
AUTHOR_BITS, FOLLOWER_ITEMS = 14, 1000


def hourly_sketches(posts: DataFrame) -> DataFrame:
    """hour_ms, topic and mergeable sketches of authors and followers."""
    rows = by_topic(posts, "ts_ms", "user_name", "followers")
    return rows.groupBy(truncate_ms(F.col("ts_ms"), HOUR_MS).alias("hour_ms"), "topic").agg(
        F.hll_sketch_agg("user_name", AUTHOR_BITS).alias("authors"),
        F.kll_sketch_agg_bigint(F.col("followers").cast("bigint"), FOLLOWER_ITEMS).alias("followers"),
    )


def reach(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """Distinct authors and median followers of each topic in every window of so many whole hours that has posts."""
    starts = F.sequence(F.col("hour_ms") - (hours - 1) * HOUR_MS, F.col("hour_ms"), F.lit(HOUR_MS).cast("bigint"))
    placed = sketches.select(F.explode(starts).alias("start_ms"), "topic", "authors", "followers")
    merged = placed.groupBy("start_ms", "topic").agg(
        F.hll_union_agg("authors").alias("authors"), F.kll_merge_agg_bigint("followers", FOLLOWER_ITEMS).alias("followers")
    )
    return merged.select(
        utc_from_ms(F.col("start_ms")).alias("window_start"),
        "topic",
        F.hll_sketch_estimate("authors").alias("authors"),
        F.kll_sketch_get_quantile_bigint("followers", F.lit(0.5)).cast("int").alias("median_followers"),
    )
