"""Jobs over a folder of input tables.

Each job takes the Spark session and the folder holding the engine's Parquet
tables (`post_messages`, `topic_rules`, `sink_registry`, `geocode_cache`,
`gazetteer`, `geocoder_responses`) and returns a DataFrame.  Jobs that write
(the archive, the quarantine, cache versions, stores) write under a fresh
folder of the shared work folder (see `postlens.config`) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir, parse_tasks
from postlens.functions.geo import point_or_null
from postlens.operators import analytics as A
from postlens.operators import rule_review
from postlens.operators.archive import dedupe_redeliveries as _dedupe
from postlens.operators.contacts import place_by_contacts, with_mentions
from postlens.operators.enrich import post_rows
from postlens.operators.field_profile import field_profile
from postlens.operators.geocode import (
    cache_hit_rate as _cache_hit_rate,
    cache_misses as _cache_misses,
    extract_geocodes as _extract,
    geocode_addresses as _geocode_addresses,
    key_counts,
    lookup_locations as _lookup,
    normalize_addresses as _normalize,
    reject_zero_point as _reject_zero,
    stale_cache_entries as _stale_cache_entries,
    update_cache as _update_cache,
)
from postlens.operators.hotspots import hotspots
from postlens.operators.inexact_addresses import match_inexactly
from postlens.operators.influence import author_influence
from postlens.operators.joins import attach_by_key
from postlens.operators.parse import REASON_NOT_JSON, parse_messages
from postlens.operators.reach import hourly_sketches, reach
from postlens.operators.sentiment import topic_sentiment as _topic_sentiment
from postlens.operators.spatial import geo_clusters, nearest_places
from postlens.operators.topics import keyword_hit_counts as _keyword_hits
from postlens.plans.batch import run_enrich_batch
from postlens.plans.inputs import Inputs, inputs_for
from postlens.schemas import POST_COLUMNS
from postlens.sinks import deletions, retention
from postlens.sinks.archive import (
    author_profiles,
    merge_author_table,
    merge_keyed_archive,
    read_author_table,
    read_day_counts,
    read_keyed_archive,
    write_by_day,
)
from postlens.sinks.day_store import replace_days
from postlens.sinks.relocation import relocate_posts
from postlens.sinks.stores import (
    MODE_FILES,
    fan_out,
    read_store,
    sinks_from_rows,
    write_document_store as _write_docs,
    write_search_index as _write_index,
)
from postlens.sinks.topic_report import topic_corrections, update_topic_report
from postlens.sources.settings import load_sink_registry as _load_sinks
from postlens.sources.settings import track_phrases as _track_phrases
from postlens.streaming.publish import publish_messages, tracked_messages

KEY = ["kafka_partition", "kafka_offset"]


def _inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    return inputs_for(spark, tables_dir)


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet under a fresh run folder and read it back."""
    path = new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _current(inp: Inputs) -> DataFrame:
    return inp.current


# -- reading ------------------------------------------------------------------------------


def read_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post log as one text payload per message with its log position."""
    return _inputs(spark, tables_dir).messages


def load_topic_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagging rules with a fixed schema, ordered by rule_order."""
    return _inputs(spark, tables_dir).rules_df


def load_sink_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry entries with a flag for the engines the post writer supports."""
    return _load_sinks(spark, tables_dir)


def track_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases that admit posts to the feed, one row per list element."""
    return _track_phrases(_inputs(spark, tables_dir).rules_df)


def publish_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay every payload unchanged to an outgoing folder; return what was sent."""
    inp = _inputs(spark, tables_dir)
    path = new_run_dir(spark, "publish_raw")
    publish_messages(inp.messages, path)
    return spark.read.parquet(path).select("kafka_partition", "kafka_offset", "value")


def publish_tracked_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward the raw messages whose text matches a tracked phrase."""
    inp = _inputs(spark, tables_dir)
    path = new_run_dir(spark, "publish_tracked_posts")
    publish_messages(tracked_messages(inp.messages, inp.phrase_words, parse_tasks(spark)), path)
    return spark.read.parquet(path).select("kafka_partition", "kafka_offset", "value")


# -- parsing and validation -------------------------------------------------------------------


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, top-level id and timestamp text of every message."""
    return _inputs(spark, tables_dir).parsed.select(
        *KEY, "kind", "post_id", F.col("timestamp_text").alias("timestamp_ms")
    )


def conform_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each message becomes a post row, with one reason code when not."""
    return _inputs(spark, tables_dir).parsed.select(*KEY, "valid", "reason")


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table (payload and reason) and return it."""
    return _written(spark, _inputs(spark, tables_dir).rejected, "quarantine")


def rejected_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per arrival hour and reason."""
    rejected = _inputs(spark, tables_dir).rejected
    return rejected.groupBy(A.hour_of(F.col("kafka_ts")).alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def feed_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that the feed delivers, by path and JSON type, with its messages and first and last arrival."""
    parsed = parse_messages(_inputs(spark, tables_dir).messages)
    return field_profile(parsed.where(~F.col("reason").eqNullSafe(REASON_NOT_JSON)))


# -- per-post projections ---------------------------------------------------------------------


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inputs(spark, tables_dir).valid_posts


def resolve_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of each valid message: own extended text, else the retweeted post's extended text, else its own short text."""
    return _valid(spark, tables_dir).select(*KEY, "text")


def tag_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule names whose keywords occur in each valid message's lower-cased text, in rule order."""
    return _valid(spark, tables_dir).select(*KEY, "topics")


def classify_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client class of each valid message: Android, iPhone, Web Client or Otros."""
    return _valid(spark, tables_dir).select(*KEY, "source")


def project_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outer post id (exact digits), retweet and favourite counts and language of each valid message."""
    return _valid(spark, tables_dir).select(*KEY, "id", "retweet_count", "favorite_count", "lang")


def count_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of top-level hashtags and user mentions of each valid message."""
    return _valid(spark, tables_dir).select(*KEY, "hashtags_count", "user_mentions_count")


def flatten_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author name, follower and friend counts and flags of each valid message."""
    return _valid(spark, tables_dir).select(
        *KEY, "user_name", "followers", "friends", "verified", "geo_enabled"
    )


def flag_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensitive flag of each valid message; false when the field is missing or null."""
    return _valid(spark, tables_dir).select(*KEY, "sensitive")


def format_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch-millisecond text and UTC date-time string of each valid message."""
    return _valid(spark, tables_dir).select(*KEY, "timestamp", "date")


def filter_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages whose text holds every word of some tracked phrase."""
    return _valid(spark, tables_dir).where(F.col("tracked")).select(*KEY, "id")


# -- geolocation ------------------------------------------------------------------------------


def normalize_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct profile location with its geocoding key and a blank-key flag."""
    return _normalize(_valid(spark, tables_dir))


def import_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocode cache dump with typed coordinates; unreadable values are negatives."""
    return _inputs(spark, tables_dir).cache


def lookup_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache lookup of every valid message's normalized profile location."""
    inp = _inputs(spark, tables_dir)
    return _lookup(inp.valid_posts, inp.cache)


def cache_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile keys of profile-only posts that the cache lacks, with their post counts."""
    inp = _inputs(spark, tables_dir)
    return _cache_misses(inp.valid_posts, inp.cache)


def geocode_cache_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of profile lookups served by the existing cache."""
    inp = _inputs(spark, tables_dir)
    return _cache_hit_rate(inp.valid_posts, inp.cache)


def stale_cache_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached points that disagree with the gazetteer, with the distance between them."""
    inp = _inputs(spark, tables_dir)
    return _stale_cache_entries(inp.cache, inp.gazetteer)


def geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache misses resolved against the gazetteer by exact key."""
    inp = _inputs(spark, tables_dir)
    return _geocode_addresses(_cache_misses(inp.valid_posts, inp.cache), inp.gazetteer)


def geocode_inexact_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses unknown to the gazetteer, placed by a name they contain or else by the closest spelling."""
    unknown = _written(spark, geocode_addresses(spark, tables_dir).where(~F.col("found")).select("address_key"), "unknown_addresses")
    return match_inexactly(unknown, _inputs(spark, tables_dir).gazetteer)


def extract_geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative or uncacheable result of each logged geocoder reply."""
    return _extract(_inputs(spark, tables_dir).table("geocoder_responses"))


def update_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert logged geocoder replies into the cache and write the new version."""
    inp = _inputs(spark, tables_dir)
    updated = _update_cache(inp.cache, _extract(inp.table("geocoder_responses")))
    return _written(spark, updated, "geocode_cache")


def reject_zero_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded profile-only posts with a geocoded [0, 0] nulled and the row kept."""
    inp = _inputs(spark, tables_dir)
    return _reject_zero(inp.valid_posts, inp.cache, inp.gazetteer)


def resolve_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location and method (point, place, profile, none) of each valid message."""
    return _inputs(spark, tables_dir).enriched.select(*KEY, "location", "method")


def split_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longitude and latitude of each valid message's location."""
    return _inputs(spark, tables_dir).enriched.select(*KEY, "longitude", "latitude")


def geocode_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the cache from the dump and the reply log; locate profile-only posts."""
    inp = _inputs(spark, tables_dir)
    cache = _update_cache(inp.cache, _extract(inp.table("geocoder_responses")))
    posts = inp.valid_posts.where(
        F.col("point").isNull() & F.col("vertex").isNull() & F.col("profile_location").isNotNull()
    )
    per_key = key_counts(posts, "profile_key").join(cache, "address_key", "left")
    per_key = per_key.withColumnRenamed("address_key", "profile_key")
    located = attach_by_key(posts, "profile_key", per_key, KEY)
    return located.select(*KEY, "address_key", point_or_null(F.col("lon"), F.col("lat")).alias("location"))


def located_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rows that can be placed on a map (non-null location)."""
    return post_rows(_inputs(spark, tables_dir).enriched.where(F.col("location").isNotNull()))


# -- the batch job ----------------------------------------------------------------------------


def enrich_posts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the whole log: write archive, quarantine and cache; return the archive.

    Rows of the archive are the 20 post columns plus the log position and are
    laid out by UTC event day.  The quarantine holds every rejected message
    with its reason.  The cache written is the imported dump plus every
    profile key resolved here (negatives included).
    """
    result = run_enrich_batch(spark, _inputs(spark, tables_dir), new_run_dir(spark, "enrich"))
    return result.archive.select(*POST_COLUMNS)


# -- stores -----------------------------------------------------------------------------------


def _sinks(inp: Inputs):
    return sinks_from_rows(inp.sinks)


def write_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert post rows into each registered search index; report document counts."""
    inp = _inputs(spark, tables_dir)
    root = new_run_dir(spark, "stores")
    rows = inp.enriched
    report = []
    for sink in _sinks(inp):
        if sink.engine != "elasticsearch":
            continue
        _write_index(rows, sink, 0, root, MODE_FILES)
        report.append((sink.name, read_store(spark, sink, root).count()))
    return spark.createDataFrame(report, "name string, documents bigint")


def write_document_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append post rows to each registered document store; report rows written."""
    inp = _inputs(spark, tables_dir)
    root = new_run_dir(spark, "stores")
    rows = inp.enriched.persist()
    report = []
    try:
        for sink in _sinks(inp):
            if sink.engine != "mongo":
                continue
            _write_docs(rows, sink, 0, root, MODE_FILES)
            report.append((sink.name, read_store(spark, sink, root).count()))
    finally:
        rows.unpersist()
    return spark.createDataFrame(report, "name string, rows_written bigint")


def fan_out_sinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every post row once to each supported store of the registry."""
    inp = _inputs(spark, tables_dir)
    return fan_out(spark, inp.enriched, _sinks(inp), 0, new_run_dir(spark, "stores"), MODE_FILES)


def write_time_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive partitioned by UTC event day; report rows per day."""
    path = new_run_dir(spark, "archive_by_day")
    write_by_day(_inputs(spark, tables_dir).enriched, path)
    return read_day_counts(spark, path)


def _rolling_stores(inp: Inputs) -> list[tuple[str, int]]:
    return [(s.name, s.time_minutes) for s in _sinks(inp) if s.time_minutes is not None]


def rolling_windows(spark: SparkSession, tables_dir: str, as_of_ms: int = retention.DEFAULT_AS_OF_MS) -> DataFrame:
    """For each rolling store, the post rows inside its retention window ending at `as_of_ms`."""
    inp = _inputs(spark, tables_dir)
    return retention.rolling_windows(inp.enriched, _rolling_stores(inp), as_of_ms)


def expire_rolling_stores(
    spark: SparkSession, tables_dir: str, as_of_ms: int = retention.DEFAULT_AS_OF_MS
) -> DataFrame:
    """Fill the registered stores with every post row, then purge the rolling ones to their windows."""
    inp = _inputs(spark, tables_dir)
    root = new_run_dir(spark, "rolling")
    sinks = [s for s in _sinks(inp) if s.time_minutes is not None]
    fan_out(spark, inp.enriched, sinks, 0, root, MODE_FILES)
    return retention.expire_stores(spark, sinks, root, as_of_ms)


def apply_delete_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the registered stores, then remove the posts that delete notices name; report the rows removed for each.

    `rows_removed` counts a post's rows once, not once for each store.
    """
    inp = _inputs(spark, tables_dir)
    root, sinks = new_run_dir(spark, "stores"), _sinks(inp)
    fan_out(spark, inp.enriched, sinks, 0, root, MODE_FILES)
    deletions.note_deleted(inp.rejected, root, 0)
    deletions.remove_deleted(spark, sinks, root)
    return deletions.removal_report(inp.enriched, deletions.deleted_posts(spark, root))


def relocate_stored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the current posts by day, apply the logged geocoder replies to them, and report the posts that moved."""
    inp, store = _inputs(spark, tables_dir), new_run_dir(spark, "located_archive")
    replace_days(spark, store, _current(inp).select(*POST_COLUMNS, "profile_key"))
    return relocate_posts(spark, store, inp.cache, _extract(inp.table("geocoder_responses")))


def archive_upsert_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the post rows into a keyed archive (latest received version per id)."""
    inp = _inputs(spark, tables_dir)
    store = new_run_dir(spark, "keyed_archive")
    merge_keyed_archive(spark, store, inp.enriched)
    return read_keyed_archive(spark, store).select(*POST_COLUMNS)


def dedupe_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct payload from its first delivery, with the number of copies."""
    return _dedupe(_inputs(spark, tables_dir).messages)


# -- reports over current posts ------------------------------------------------------------------


def top_posts_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most retweeted current posts of each product."""
    return A.top_posts_per_topic(_current(_inputs(spark, tables_dir)))


def top_authors_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five authors with most current posts about each product."""
    return A.top_authors_per_topic(_current(_inputs(spark, tables_dir)))


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions of each author, split where posts are more than 30 minutes apart."""
    return A.author_sessions(_current(_inputs(spark, tables_dir)))


def language_mix_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts per product and declared language."""
    return A.language_mix_per_topic(_current(_inputs(spark, tables_dir)))


def sensitive_share_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current posts flagged sensitive per product."""
    return A.sensitive_share_per_topic(_current(_inputs(spark, tables_dir)))


def engagement_by_topic_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily posts, retweets and favourites per product."""
    return A.engagement_by_topic_day(_current(_inputs(spark, tables_dir)))


def keyword_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts matched by each keyword of each rule, to audit the rule set."""
    inp = _inputs(spark, tables_dir)
    return _keyword_hits(_current(inp), inp.rules, spark)


def topic_leaderboard_rolling(
    spark: SparkSession, tables_dir: str, as_of_ms: int = retention.DEFAULT_AS_OF_MS
) -> DataFrame:
    """Dense rank of products by posts inside each rolling store's window."""
    inp = _inputs(spark, tables_dir)
    return A.topic_leaderboard_rolling(_current(inp), inp.rules, _rolling_stores(inp), as_of_ms, spark)


def topic_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts per product per UTC hour of event time."""
    return A.topic_counts_hourly(_current(_inputs(spark, tables_dir)))


def topic_trend_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts per product in one-hour windows sliding every ten minutes."""
    return A.topic_trend_sliding(_current(_inputs(spark, tables_dir)))


def source_share_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each client class among the current posts of each product."""
    return A.source_share_by_topic(_current(_inputs(spark, tables_dir)))


def topic_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts tagged with both products of each pair."""
    inp = _inputs(spark, tables_dir)
    return A.topic_cooccurrence(_current(inp), inp.rules)


def location_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts by location method, zero counts included."""
    return A.location_method_counts(_current(_inputs(spark, tables_dir)), spark)


def map_points_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map layer: one point per located current post and product."""
    return A.map_points_feed(_current(_inputs(spark, tables_dir)))


def viewport_posts(
    spark: SparkSession,
    tables_dir: str,
    min_lon: float = -10,
    max_lon: float = 30,
    min_lat: float = 35,
    max_lat: float = 60,
) -> DataFrame:
    """Located current posts inside a map viewport, bounds inclusive; Europe unless bounds are given."""
    return A.viewport_posts(_current(_inputs(spark, tables_dir)), min_lon, max_lon, min_lat, max_lat)


def grid_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located current posts per product on a one-degree grid."""
    return A.grid_heatmap(_current(_inputs(spark, tables_dir)))


def unlocated_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts without a location by cause, to monitor geocoding quality."""
    return A.unlocated_reasons(_current(_inputs(spark, tables_dir)), spark)


def tracked_vs_tagged_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts by whether phrase tracking and keyword tagging accept them."""
    return A.tracked_vs_tagged_audit(_current(_inputs(spark, tables_dir)))


def approx_distinct_authors_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per product (HyperLogLog sketches)."""
    return A.approx_distinct_authors_per_topic(_current(_inputs(spark, tables_dir)))


def approx_follower_quantiles_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile followers per product."""
    return A.approx_follower_quantiles_per_topic(_current(_inputs(spark, tables_dir)))


def approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent normalized profile addresses among messages."""
    return A.approx_top_locations(_valid(spark, tables_dir))


def nearest_place_reverse_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest gazetteer place of every current post located by point or place box."""
    inp = _inputs(spark, tables_dir)
    return nearest_places(_current(inp), inp.gazetteer)


def geo_clusters_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty geographic clusters of located current posts (k-means)."""
    return geo_clusters(_current(_inputs(spark, tables_dir)), k=20)


def topic_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a product has far more posts than in the day before."""
    return A.topic_burst_alerts(A.topic_counts_hourly(_current(_inputs(spark, tables_dir))))


def fill_missing_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location of each unlocated current post, taken from its author's located post nearest in time."""
    return A.fill_missing_locations(_current(_inputs(spark, tables_dir)))


def profile_location_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median distance between profile addresses and where their authors really post."""
    inp = _inputs(spark, tables_dir)
    return A.profile_location_accuracy(_current(inp), inp.cache, inp.gazetteer)


def author_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's share of all influence in the retweet network."""
    return author_influence(_current(_inputs(spark, tables_dir)))


def map_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of any shape where many current posts lie close together, with their number of posts."""
    return hotspots(_current(_inputs(spark, tables_dir)))


def locate_authors_by_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors without a located post, placed where most of their contacts are."""
    inp = _inputs(spark, tables_dir)
    return place_by_contacts(_written(spark, with_mentions(_current(inp), inp.messages), "mentions"))


def topic_reach_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors and median followers of each product in every 24 hours, from stored hourly sketches."""
    return reach(_written(spark, hourly_sketches(_current(_inputs(spark, tables_dir))), "reach"))


def topic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of favourable posts about each product and day, by a model that learns from emoji."""
    return _topic_sentiment(_current(_inputs(spark, tables_dir)))


def topic_report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each hour of arrivals changed in the hourly figures per product."""
    store = new_run_dir(spark, "topic_report")
    update_topic_report(spark, store, _inputs(spark, tables_dir).enriched, 0)
    return topic_corrections(spark, store)


# -- reviewing the rules --------------------------------------------------------------------------


def keyword_rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts that gain or lose a product when the revised rules replace today's."""
    inp = _inputs(spark, tables_dir)
    return rule_review.keyword_rule_changes(_current(inp), inp.rules, inp.next_rules)


def keyword_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts of each product under today's and under the revised rules."""
    inp = _inputs(spark, tables_dir)
    return rule_review.keyword_rule_counts(_current(inp), inp.rules, inp.next_rules)


def keyword_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten words for each rule that are typical of posts it should tag but does not."""
    inp = _inputs(spark, tables_dir)
    return rule_review.keyword_suggestions(_current(inp), inp.rules)


# -- reports over valid messages ------------------------------------------------------------------


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages that reached the log more than an hour after their event time."""
    return A.late_arrivals_report(_valid(spark, tables_dir))


def author_latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-author latest profile, distinct posts and activity span.

    The valid messages are merged into an author table (kept per author and
    post id, so merging more messages later gives the same result as
    recomputing); the profile view is read from it.
    """
    store = new_run_dir(spark, "authors")
    merge_author_table(spark, store, _valid(spark, tables_dir))
    return author_profiles(read_author_table(spark, store))


__all__ = [name for name in dir() if not name.startswith("_")]
