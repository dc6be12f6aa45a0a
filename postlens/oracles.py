"""Independent SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the input tables registered as views under their own
names.  The statements live beside the code they describe
(`operators/parse_sql.py`, `operators/geocode_sql.py`); this module only
collects them by job name.
"""

from postlens.operators import enrich_sql as E
from postlens.operators import geocode_sql as G
from postlens.operators import parse_sql as P

ORACLE_SQL: dict[str, str] = {
    "conform_posts": P.CONFORM_POSTS_SQL,
    "parse_posts": P.PARSE_POSTS_SQL,
    "rejected_messages": P.REJECTED_MESSAGES_SQL,
    "rejected_reason_counts": P.REJECTED_REASON_COUNTS_SQL,
    "resolve_text": P.RESOLVE_TEXT_SQL,
    "tag_topics": P.TAG_TOPICS_SQL,
    "filter_tracked": P.FILTER_TRACKED_SQL,
    "classify_source": P.CLASSIFY_SOURCE_SQL,
    "project_post": P.PROJECT_POST_SQL,
    "count_entities": P.COUNT_ENTITIES_SQL,
    "flatten_author": P.FLATTEN_AUTHOR_SQL,
    "flag_sensitive": P.FLAG_SENSITIVE_SQL,
    "format_event_time": P.FORMAT_EVENT_TIME_SQL,
    "late_arrivals_report": P.LATE_ARRIVALS_REPORT_SQL,
    "dedupe_redeliveries": P.DEDUPE_REDELIVERIES_SQL,
    "import_cache": G.IMPORT_CACHE_SQL,
    "extract_geocodes": G.EXTRACT_GEOCODES_SQL,
    "update_cache": G.UPDATE_CACHE_SQL,
    "track_phrases": G.TRACK_PHRASES_SQL,
    "load_topic_rules": G.LOAD_TOPIC_RULES_SQL,
    "load_sink_registry": G.LOAD_SINK_REGISTRY_SQL,
    "enrich_posts_batch": E.ENRICH_POSTS_BATCH_SQL,
    "located_posts": E.LOCATED_POSTS_SQL,
    "archive_upsert_by_id": E.ARCHIVE_UPSERT_BY_ID_SQL,
    "resolve_location": E.RESOLVE_LOCATION_SQL,
    "split_point": E.SPLIT_POINT_SQL,
    "lookup_locations": E.LOOKUP_LOCATIONS_SQL,
    "normalize_addresses": E.NORMALIZE_ADDRESSES_SQL,
    "cache_misses": E.CACHE_MISSES_SQL,
    "top_posts_per_topic": E.TOP_POSTS_PER_TOPIC_SQL,
    "top_authors_per_topic": E.TOP_AUTHORS_PER_TOPIC_SQL,
    "language_mix_per_topic": E.LANGUAGE_MIX_PER_TOPIC_SQL,
    "sensitive_share_per_topic": E.SENSITIVE_SHARE_PER_TOPIC_SQL,
    "engagement_by_topic_day": E.ENGAGEMENT_BY_TOPIC_DAY_SQL,
    "source_share_by_topic": E.SOURCE_SHARE_BY_TOPIC_SQL,
    "topic_cooccurrence": E.TOPIC_COOCCURRENCE_SQL,
    "topic_counts_hourly": E.TOPIC_COUNTS_HOURLY_SQL,
    "location_method_counts": E.LOCATION_METHOD_COUNTS_SQL,
    "map_points_feed": E.MAP_POINTS_FEED_SQL,
    "viewport_posts": E.VIEWPORT_POSTS_SQL,
    "grid_heatmap": E.GRID_HEATMAP_SQL,
    "tracked_vs_tagged_audit": E.TRACKED_VS_TAGGED_AUDIT_SQL,
    "keyword_hit_counts": E.KEYWORD_HIT_COUNTS_SQL,
    "topic_trend_sliding": E.TOPIC_TREND_SLIDING_SQL,
    "author_sessions": E.AUTHOR_SESSIONS_SQL,
    "unlocated_reasons": E.UNLOCATED_REASONS_SQL,
    "nearest_place_reverse_geocode": E.NEAREST_PLACE_REVERSE_GEOCODE_SQL,
    "rolling_windows": E.ROLLING_WINDOWS_SQL,
    "expire_rolling_stores": E.EXPIRE_ROLLING_STORES_SQL,
    "topic_leaderboard_rolling": E.TOPIC_LEADERBOARD_ROLLING_SQL,
    "write_time_partitioned": E.WRITE_TIME_PARTITIONED_SQL,
    "write_search_index": E.WRITE_SEARCH_INDEX_SQL,
    "write_document_store": E.WRITE_DOCUMENT_STORE_SQL,
    "fan_out_sinks": E.FAN_OUT_SINKS_SQL,
    "enrich_posts_stream": E.ENRICH_POSTS_STREAM_SQL,
    "topic_counts_running_stream": E.TOPIC_COUNTS_RUNNING_STREAM_SQL,
    "dedupe_stream_by_id": E.DEDUPE_STREAM_BY_ID_SQL,
    "geocode_addresses": E.GEOCODE_ADDRESSES_SQL,
    "geocode_incremental": E.GEOCODE_INCREMENTAL_SQL,
    "reject_zero_point": E.REJECT_ZERO_POINT_SQL,
    "geocode_cache_hit_rate": E.GEOCODE_CACHE_HIT_RATE_SQL,
    "approx_top_locations": E.APPROX_TOP_LOCATIONS_SQL,
    "author_latest_profile": E.AUTHOR_LATEST_PROFILE_SQL,
    "geocode_from_responses": E.GEOCODE_FROM_RESPONSES_SQL,
    "read_post_messages": P.READ_POST_MESSAGES_SQL,
    "publish_raw": P.PUBLISH_RAW_SQL,
    "publish_tracked_posts": P.PUBLISH_TRACKED_POSTS_SQL,
    "stale_cache_entries": G.STALE_CACHE_ENTRIES_SQL,
}
