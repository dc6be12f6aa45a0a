"""Reports over current posts (one row per post id) and over valid messages.

All reports are aggregations; hot products, authors or places are absorbed by
partial aggregation before any shuffle.  Top-k reports use a ranking window
with a `<= k` filter, which Spark turns into a per-task group limit ahead of
the shuffle, so no task ever sorts a whole product's posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.geo import haversine_km, point_or_null
from postlens.functions.text import is_blank
from postlens.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    ms_from_utc,
    truncate_ms,
    utc_day,
    utc_from_ms,
)
from postlens.operators.geocode import METHOD_POINT, METHODS
from postlens.sinks.retention import prune_days
from postlens.sources.settings import TopicRule


def by_topic(posts: DataFrame, *cols: str) -> DataFrame:
    """One row per (post, topic) for tagged posts."""
    return posts.select(F.explode("topics").alias("topic"), *cols)


def _id_number(col: str = "id") -> Column:
    return F.col(col).cast("decimal(38,0)")


def top_posts_per_topic(current: DataFrame, k: int = 10) -> DataFrame:
    rows = by_topic(current, "id", "retweet_count")
    w = Window.partitionBy("topic").orderBy(F.col("retweet_count").desc(), _id_number().asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("topic", F.col("rank").cast("int"), "id", "retweet_count")
    )


def top_authors_per_topic(current: DataFrame, k: int = 5) -> DataFrame:
    counts = by_topic(current, "user_name").groupBy("topic", "user_name").agg(
        F.count(F.lit(1)).alias("posts")
    )
    # Binary collation orders strings by code point.
    w = Window.partitionBy("topic").orderBy(F.col("posts").desc(), F.col("user_name").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("topic", F.col("rank").cast("int"), "user_name", "posts")
    )


def language_mix_per_topic(current: DataFrame) -> DataFrame:
    return by_topic(current, "lang").groupBy("topic", "lang").agg(F.count(F.lit(1)).alias("posts"))


def sensitive_share_per_topic(current: DataFrame) -> DataFrame:
    agg = by_topic(current, "sensitive").groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("sensitive")).alias("sensitive_posts"),
    )
    return agg.select(
        "topic",
        "posts",
        F.col("sensitive_posts").cast("bigint"),
        (F.col("sensitive_posts") / F.col("posts")).cast("double").alias("share"),
    )


def engagement_by_topic_day(current: DataFrame) -> DataFrame:
    rows = by_topic(current, "ts_ms", "retweet_count", "favorite_count")
    agg = rows.groupBy(utc_day(F.col("ts_ms")).alias("day"), "topic").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("retweet_count").cast("bigint").alias("retweets"),
        F.sum("favorite_count").cast("bigint").alias("favorites"),
    )
    return agg.select(
        "day",
        "topic",
        "posts",
        "retweets",
        "favorites",
        (F.col("retweets") / F.col("posts")).cast("double").alias("avg_retweets"),
    )


def source_share_by_topic(current: DataFrame) -> DataFrame:
    counts = by_topic(current, "source").groupBy("topic", "source").agg(
        F.count(F.lit(1)).alias("posts")
    )
    # The window runs over the aggregated rows: at most four per product.
    total = F.sum("posts").over(Window.partitionBy("topic"))
    return counts.select("topic", "source", "posts", (F.col("posts") / total).cast("double").alias("share"))


def topic_cooccurrence(current: DataFrame, rules: list[TopicRule]) -> DataFrame:
    """Pairs of products tagged on the same post.

    Posts are first counted per distinct tag combination (a partial
    aggregation; there are few combinations), then each combination's pairs,
    ordered by rule order, are weighted by its count.
    """
    # A name that several rules have counts from the first of them.
    order = {r.name: r.rule_order for r in sorted(rules, key=lambda r: r.rule_order, reverse=True)}
    rank_map = F.create_map(*[x for name, o in order.items() for x in (F.lit(name), F.lit(o))]) if order else None
    combos = current.where(F.size("topics") >= 2).groupBy("topics").agg(F.count(F.lit(1)).alias("n"))
    tagged = combos.select(F.posexplode("topics").alias("i", "a"), "topics", "n")
    pairs = tagged.select(
        "a", "n", F.explode(F.slice("topics", F.col("i") + 2, F.size("topics"))).alias("b")
    )
    if rank_map is None:
        a_first = F.col("a") <= F.col("b")
    else:
        a_first = F.coalesce(rank_map[F.col("a")], F.lit(1 << 30)) <= F.coalesce(
            rank_map[F.col("b")], F.lit(1 << 30)
        )
    ordered = pairs.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("topic_a"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("topic_b"),
        "n",
    )
    return ordered.groupBy("topic_a", "topic_b").agg(F.sum("n").cast("bigint").alias("posts"))


def topic_counts_hourly(current: DataFrame) -> DataFrame:
    rows = by_topic(current, "ts_ms")
    return rows.groupBy(
        utc_from_ms(truncate_ms(F.col("ts_ms"), HOUR_MS)).alias("hour_start"), "topic"
    ).agg(F.count(F.lit(1)).alias("posts"))


def topic_trend_sliding(
    current: DataFrame, size_minutes: int = 60, slide_minutes: int = 10
) -> DataFrame:
    """Counts in windows of `size_minutes` sliding every `slide_minutes`.

    Posts are first counted per (slide-sized slot, product) with a partial
    aggregation; only those slot counts are fanned out to the windows that
    contain them, so the fan-out is bounded by the time span, not by the
    number of posts.  Requires `size_minutes` to be a multiple of
    `slide_minutes`.
    """
    size_ms, slide_ms = size_minutes * MINUTE_MS, slide_minutes * MINUTE_MS
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    steps = size_ms // slide_ms
    slots = by_topic(current, "ts_ms").groupBy(
        truncate_ms(F.col("ts_ms"), slide_ms).alias("slot_ms"), "topic"
    ).agg(F.count(F.lit(1)).alias("n"))
    starts = F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda i: F.col("slot_ms") - i * F.lit(slide_ms))
    windows = slots.select("topic", "n", F.explode(starts).alias("start_ms"))
    agg = windows.groupBy("start_ms", "topic").agg(F.sum("n").cast("bigint").alias("posts"))
    return agg.select(
        utc_from_ms(F.col("start_ms")).alias("window_start"),
        utc_from_ms(F.col("start_ms") + F.lit(size_ms)).alias("window_end"),
        "topic",
        "posts",
    )


def location_method_counts(current: DataFrame, spark: SparkSession) -> DataFrame:
    counts = current.groupBy("method").agg(F.count(F.lit(1)).alias("posts"))
    methods = spark.createDataFrame([(m,) for m in METHODS], "method string")
    return methods.join(F.broadcast(counts), "method", "left").select(
        "method", F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts")
    )


def map_points_feed(current: DataFrame) -> DataFrame:
    located = current.where(F.col("location").isNotNull())
    return by_topic(located, "id", "longitude", "latitude", "source", "date").select(
        "id", "topic", "longitude", "latitude", "source", "date"
    )


def viewport_posts(
    current: DataFrame,
    min_lon: float = -10.0,
    max_lon: float = 30.0,
    min_lat: float = 35.0,
    max_lat: float = 60.0,
) -> DataFrame:
    return current.where(
        F.col("longitude").between(min_lon, max_lon) & F.col("latitude").between(min_lat, max_lat)
    ).select("id", "longitude", "latitude", "topics")


def grid_heatmap(current: DataFrame) -> DataFrame:
    located = current.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    cells = by_topic(
        located,
        F.floor("longitude").cast("int").alias("cell_lon"),
        F.floor("latitude").cast("int").alias("cell_lat"),
    )
    return cells.groupBy("cell_lon", "cell_lat", "topic").agg(F.count(F.lit(1)).alias("posts"))


# Causes of a missing location, in the order they are tested.
UNLOCATED_REASONS = ["no_profile", "blank_key", "cache_negative", "unknown_address", "zero_point"]


def unlocated_reasons(current: DataFrame, spark: SparkSession) -> DataFrame:
    """Current posts without a location, by cause, zero counts included.

    A post has no point and no place box, then: no profile location
    (no_profile); a profile that normalizes to a blank key (blank_key); a key
    the cache records as having no location (cache_negative); a key neither
    cache nor gazetteer knows (unknown_address); or a geocoded [0, 0]
    (zero_point).
    """
    reason = (
        F.when(F.col("profile_location").isNull(), F.lit("no_profile"))
        .when(F.col("profile_key").isNull(), F.lit("blank_key"))
        .when(F.col("negative_hit"), F.lit("cache_negative"))
        .when(F.col("geo_lon").isNull() | F.col("geo_lat").isNull(), F.lit("unknown_address"))
        .otherwise(F.lit("zero_point"))
    )
    counts = (
        current.where(F.col("method") == "none")
        .groupBy(reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    reasons = spark.createDataFrame([(r,) for r in UNLOCATED_REASONS], "reason string")
    return reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce(F.col("posts"), F.lit(0)).cast("bigint").alias("posts")
    )


def tracked_vs_tagged_audit(current: DataFrame) -> DataFrame:
    return current.groupBy(
        F.col("tracked").alias("tracked"), (F.size("topics") > 0).alias("tagged")
    ).agg(F.count(F.lit(1)).alias("posts"))


def topic_leaderboard_rolling(
    current: DataFrame,
    rules: list[TopicRule],
    stores: list[tuple[str, int]],
    as_of_ms: int,
    spark: SparkSession,
) -> DataFrame:
    """Dense rank of products by posts inside each rolling store's window.

    One pass counts every (store, product) pair with conditional counters;
    the zero-filled grid of stores x products is then ranked.
    """
    names = list(dict.fromkeys(r.name for r in sorted(rules, key=lambda r: r.rule_order)))
    schema = "sink_name string, topic string, posts bigint, rank int"
    if not names or not stores:
        return spark.createDataFrame([], schema)
    counters = [
        F.count_if(F.col("ts_ms") >= F.lit(as_of_ms - minutes * MINUTE_MS)).alias(f"s{i}")
        for i, (_, minutes) in enumerate(stores)
    ]
    earliest = as_of_ms - max(minutes for _, minutes in stores) * MINUTE_MS
    counts = by_topic(prune_days(current, earliest), "ts_ms").groupBy("topic").agg(*counters)
    grid = spark.createDataFrame(
        [(s, i, t) for i, (s, _) in enumerate(stores) for t in names],
        "sink_name string, store int, topic string",
    )
    pick = F.coalesce(
        *[F.when(F.col("store") == i, F.col(f"s{i}")) for i in range(len(stores))]
    )
    filled = grid.join(F.broadcast(counts), "topic", "left").select(
        "sink_name", "topic", F.coalesce(pick, F.lit(0)).cast("bigint").alias("posts")
    )
    w = Window.partitionBy("sink_name").orderBy(F.col("posts").desc())
    return filled.select("sink_name", "topic", "posts", F.dense_rank().over(w).cast("int").alias("rank"))


# -- reports over valid messages ------------------------------------------------------


def late_arrivals_report(valid: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Messages that reached the log more than `threshold_minutes` after event time."""
    arrival_us = F.timestamp_diff(
        "MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.col("kafka_ts")
    )
    delay_us = arrival_us - F.col("ts_ms") * F.lit(1000)
    return valid.where(delay_us > F.lit(threshold_minutes * MINUTE_MS * 1000)).select(
        "kafka_partition",
        "kafka_offset",
        "id",
        utc_from_ms(F.col("ts_ms")).alias("event_time"),
        "kafka_ts",
        F.floor(delay_us / F.lit(MINUTE_MS * 1000)).cast("bigint").alias("delay_minutes"),
    )


def author_sessions(current: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each author's posts, split where the gap exceeds `gap_minutes`.

    Posts are first reduced to one row per (author, gap-sized time slot):
    inside a half-open slot no two posts can be more than a gap apart, so a
    slot always belongs to one session.  This aggregation is partial and
    spreads a prolific author over many tasks.  Sessions are then chained over
    the slot summaries, whose count per author is bounded by the time span,
    not by the number of posts.
    """
    gap_ms = gap_minutes * MINUTE_MS
    slots = current.groupBy("user_name", F.floor(F.col("ts_ms") / F.lit(gap_ms)).alias("slot")).agg(
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("posts"),
    )
    w = Window.partitionBy("user_name").orderBy("slot")
    starts = slots.withColumn(
        "new_session",
        F.coalesce(F.col("first_ms") - F.lag("last_ms").over(w) > F.lit(gap_ms), F.lit(True)).cast("int"),
    ).withColumn("session", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = starts.groupBy("user_name", "session").agg(
        F.min("first_ms").alias("start_ms"),
        F.max("last_ms").alias("end_ms"),
        F.sum("posts").cast("bigint").alias("posts"),
    )
    return sessions.select(
        "user_name",
        utc_from_ms(F.col("start_ms")).alias("session_start"),
        utc_from_ms(F.col("end_ms")).alias("session_end"),
        "posts",
    )


def approx_distinct_authors_per_topic(current: DataFrame, bits: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct authors per product (2^14 registers: 0.8% rel. error).

    The sketch is one value of each group; `approx_count_distinct` would
    spread its registers over more than a thousand columns.
    """
    return by_topic(current, "user_name").groupBy("topic").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", bits)).alias("authors")
    )


def approx_follower_quantiles_per_topic(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile follower counts per product.

    `percentile_approx` keeps a mergeable sketch per task; its rank error is
    at most 1/accuracy of the count.
    """
    q = F.percentile_approx("followers", [0.5, 0.9, 0.99], accuracy)
    agg = by_topic(current, "followers").groupBy("topic").agg(q.alias("q"))
    return agg.select(
        "topic",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_locations(valid: DataFrame, k: int = 20, min_share: float = 0.005) -> DataFrame:
    """The most frequent non-blank profile address keys among messages.

    Counts are exact (a partial aggregation per key) and the top k is taken
    with a distributed ordered limit, which satisfies any looser estimate.
    Only keys holding at least `min_share` of the messages are listed.
    """
    keyed = valid.where(
        F.col("profile_location").isNotNull()
        & F.col("address_key").isNotNull()
        & ~is_blank(F.col("address_key"))
    )
    counts = keyed.groupBy("address_key").agg(F.count(F.lit(1)).alias("posts"))
    # Keys below `min_share` of the messages are never reported, however few
    # keys there are.
    total = counts.select(F.coalesce(F.sum("posts"), F.lit(0))).scalar()
    frequent = counts.where(F.col("posts") >= total * F.lit(min_share))
    return frequent.orderBy(F.col("posts").desc(), F.col("address_key").asc()).limit(k)


def hour_of(ts_ntz: Column) -> Column:
    return utc_from_ms(truncate_ms(ms_from_utc(ts_ntz), HOUR_MS))


def topic_burst_alerts(hourly: DataFrame) -> DataFrame:
    """Hours in which a topic has far more posts than in the day before.

    `hourly` has hour_start, topic and posts.  An hour is reported if its posts
    exceed the mean of the 24 hours before by more than three standard
    deviations; hours without posts count 0.  The comparison is made in whole
    numbers, so rounding never decides.  The first 24 hours of the table have
    no full day before them and are left out.
    """
    hours = hourly.withColumn("hour", F.floor(ms_from_utc(F.col("hour_start")) / HOUR_MS))
    day_before = Window.partitionBy("topic").orderBy("hour").rangeBetween(-24, -1)
    number = F.col("posts").cast("decimal(18,0)")
    sums = hours.select(
        "*",
        F.coalesce(F.sum(number).over(day_before), F.lit(0)).cast("decimal(18,0)").alias("total"),
        F.coalesce(F.sum(number * number).over(day_before), F.lit(0)).cast("decimal(36,0)").alias("squares"),
    )
    first = hours.agg(F.min("hour").alias("first"))
    above = (number * 24 - F.col("total")).cast("decimal(18,0)")
    burst = (above > 0) & (above * above > 9 * (24 * F.col("squares") - F.col("total") * F.col("total")))
    known = sums.crossJoin(F.broadcast(first)).where(F.col("hour") >= F.col("first") + 24)
    return known.where(burst).select("hour_start", "topic", "posts", (F.col("total").cast("double") / 24).alias("mean"))


def fill_missing_locations(current: DataFrame) -> DataFrame:
    """For each unlocated post, the location of its author's located post nearest in time.

    Ties go to the earlier post, then to the smaller id.  An author's posts are
    dealt by hour, so that one who writes a large part of all posts is spread
    over many tasks; each hour also knows the last located post before it and
    the first one after it, which come from one summary row per author and hour.
    """
    number = F.col("id").cast("decimal(38,0)")
    located = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    posts = current.select("user_name", "id", "ts_ms", "location", "longitude", "latitude", F.floor(F.col("ts_ms") / HOUR_MS).alias("hour"))
    parts = ["id", "longitude", "latitude"]
    # The greatest `earlier` is the latest post, the least `later` the earliest; of equal times the smaller id.
    earlier = F.when(located, F.struct("ts_ms", (-number).alias("order"), *parts))
    later = F.when(located, F.struct("ts_ms", number.alias("order"), *parts))
    posts = posts.select("*", earlier.alias("earlier"), later.alias("later"))

    by_hour = posts.groupBy("user_name", "hour").agg(F.max("earlier").alias("last"), F.min("later").alias("first"))
    hours = Window.partitionBy("user_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours_back = Window.partitionBy("user_name").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    around = by_hour.select("user_name", "hour", F.max("last").over(hours).alias("before"), F.min("first").over(hours_back).alias("after"))

    inside = Window.partitionBy("user_name", "hour")
    up_to = inside.orderBy("ts_ms").rangeBetween(Window.unboundedPreceding, 0)
    from_on = inside.orderBy(F.desc("ts_ms")).rangeBetween(Window.unboundedPreceding, 0)
    near = posts.select("*", F.max("earlier").over(up_to).alias("own_before"), F.min("later").over(from_on).alias("own_after"))
    near = near.where(F.col("location").isNull()).join(around, ["user_name", "hour"])
    sides = [F.coalesce("own_before", "before"), F.coalesce("own_after", "after")]
    gaps = [
        F.when(s.isNotNull(), F.struct(F.abs(F.col("ts_ms") - s["ts_ms"]).alias("gap_ms"), s["ts_ms"].alias("at"), *[s[c].alias(c) for c in parts]))
        for s in sides
    ]
    found = near.select(F.col("id").alias("post"), F.least(*gaps).alias("s")).where(F.col("s").isNotNull())
    return found.select(F.col("post").alias("id"), F.col("s.id").alias("source_id"), "s.longitude", "s.latitude", "s.gap_ms")


def profile_location_accuracy(current: DataFrame, cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """How far authors post from the place that their profile names, for each profile address.

    Uses posts with an exact point whose address has a known place: the cached
    point if the cache holds the address, else the gazetteer's.  Addresses known
    to have no place, or placed at exactly [0, 0], are left out.  Posts are
    counted per address and point before anything else, so a popular address
    costs a row for each point, not for each post.
    """
    lon, lat = F.get("point", F.lit(0)), F.get("point", F.lit(1))
    posts = current.where((F.col("method") == METHOD_POINT) & ~is_blank(F.col("address_key")))
    posts = posts.where(lon.between(-180, 180) & lat.between(-90, 90))
    points = posts.groupBy("address_key", lon.alias("lon"), lat.alias("lat")).agg(F.count(F.lit(1)).alias("n"))
    cached = cache.select("address_key", F.lit(True).alias("cached"), F.col("lon").alias("c_lon"), F.col("lat").alias("c_lat"))
    listed = gazetteer.select("address_key", F.col("lon").alias("g_lon"), F.col("lat").alias("g_lat"))
    known = points.join(cached, "address_key", "left").join(listed, "address_key", "left")
    place_lon, place_lat = (F.when(F.col("cached"), F.col(f"c_{c}")).otherwise(F.col(f"g_{c}")) for c in ("lon", "lat"))
    known = known.where(point_or_null(place_lon, place_lat).isNotNull())
    distance = haversine_km(F.col("lon"), F.col("lat"), place_lon, place_lat)
    measured = known.select("address_key", "n", distance.alias("km"))
    return measured.groupBy("address_key").agg(F.sum("n").alias("posts"), F.percentile("km", 0.5, F.col("n")).alias("median_km"))
