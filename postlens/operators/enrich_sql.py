"""Independent SQL (DuckDB dialect) for enriched posts and the reports on them.

`ENRICHED_POSTS` extends the message classification of `parse_sql` with the
post fields, topics, phrase tracking, profile-address keys and the location;
`CURRENT_POSTS` keeps the latest received row of each post id.  The
statements below select from them.  Key folding uses the same character
lists as the Spark expression (built from the same rule), written into the
SQL as `translate` arguments.
"""

from postlens.functions.text import ACCENTED_LATIN, ACCENTED_LATIN_BASE, ASCII_PUNCTUATION
from postlens.operators.geocode_sql import IMPORT_CACHE_SQL, UPDATE_CACHE_SQL
from postlens.operators.parse_sql import CONFORMED_MESSAGES


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _normalized(col: str) -> str:
    lowered = f"lower(replace({col}, 'İ', 'i̇'))"
    folded = f"translate({lowered}, {_literal(ACCENTED_LATIN + 'øł' + ASCII_PUNCTUATION)}, {_literal(ACCENTED_LATIN_BASE + 'ol')})"
    return f"replace(replace(replace({folded}, 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe')"


# Blank keys: empty or Unicode white space only.
_BLANK = "regexp_full_match({k}, '[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]*')"

_LOWERED_TEXT = "lower(replace(text, 'İ', 'i̇'))"
_TOKEN_SPLIT = "list_filter(regexp_split_to_array({x}, '[^\\p{{L}}\\p{{N}}]+'), lambda t: t <> '')"

ENRICHED_POSTS = CONFORMED_MESSAGES + """
, rules AS (
    SELECT list(struct_pack(name := name, keywords := keywords) ORDER BY rule_order) AS r FROM topic_rules
),
phrases AS (
    SELECT list(w) AS ws FROM (
        SELECT """ + _TOKEN_SPLIT.format(x="lower(p)") + """ AS w
        FROM (SELECT unnest(topics) AS p FROM topic_rules)
    ) WHERE len(w) > 0
),
imported AS (""" + IMPORT_CACHE_SQL + """),
p1 AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, id, text, timestamp, ts_ms,
        """ + _LOWERED_TEXT + """ AS lt,
        json_extract_string(j, '$.source') AS raw_source,
        json_extract(j, '$.retweet_count')::INTEGER AS retweet_count,
        json_extract(j, '$.favorite_count')::INTEGER AS favorite_count,
        json_array_length(j, '$.entities.hashtags')::INTEGER AS hashtags_count,
        json_array_length(j, '$.entities.user_mentions')::INTEGER AS user_mentions_count,
        json_extract_string(j, '$.user.screen_name') AS user_name,
        json_extract(j, '$.user.followers_count')::INTEGER AS followers,
        json_extract(j, '$.user.friends_count')::INTEGER AS friends,
        json_extract(j, '$.user.verified')::BOOLEAN AS verified,
        json_extract(j, '$.user.geo_enabled')::BOOLEAN AS geo_enabled,
        json_extract_string(j, '$.user.location') AS profile_location,
        TRY_CAST(json_extract(j, '$.coordinates.coordinates') AS DOUBLE[]) AS point,
        TRY_CAST(json_extract(j, '$.place.bounding_box.coordinates[0][0]') AS DOUBLE[]) AS vertex,
        coalesce(CASE WHEN json_type(j, '$.possibly_sensitive') = 'BOOLEAN'
                      THEN json_extract(j, '$.possibly_sensitive')::BOOLEAN END, false) AS sensitive,
        json_extract_string(j, '$.lang') AS lang
    FROM v
),
p2 AS (
    SELECT *,
        coalesce([x.name FOR x IN (SELECT r FROM rules)
                  IF len([k FOR k IN x.keywords IF k IS NOT NULL AND contains(lt, k)]) > 0], []) AS topics,
        len([w FOR w IN (SELECT ws FROM phrases)
             IF list_has_all(""" + _TOKEN_SPLIT.format(x="lt") + """, w)]) > 0 AS tracked,
        CASE WHEN lower(raw_source) LIKE '%android%' THEN 'Android'
             WHEN lower(raw_source) LIKE '%iphone%' THEN 'iPhone'
             WHEN contains(raw_source, 'Web Client') THEN 'Web Client'
             ELSE 'Otros' END AS source,
        strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') AS date,
        """ + _normalized("profile_location") + """ AS address_key
    FROM p1
),
p3 AS (
    SELECT *,
        CASE WHEN point IS NULL AND vertex IS NULL AND profile_location IS NOT NULL
                  AND NOT """ + _BLANK.format(k="address_key") + """ THEN address_key END AS profile_key
    FROM p2
),
p4 AS (
    SELECT p3.*,
        c.address_key IS NOT NULL AS hit,
        CASE WHEN c.address_key IS NOT NULL THEN c.lon ELSE g.lon END AS geo_lon,
        CASE WHEN c.address_key IS NOT NULL THEN c.lat ELSE g.lat END AS geo_lat
    FROM p3
    LEFT JOIN imported c ON c.address_key = p3.profile_key
    LEFT JOIN gazetteer g ON g.address_key = p3.profile_key
),
e AS (
    SELECT *,
        coalesce(point, vertex,
                 CASE WHEN profile_key IS NOT NULL AND geo_lon IS NOT NULL AND geo_lat IS NOT NULL
                           AND NOT (geo_lon = 0 AND geo_lat = 0) THEN [geo_lon, geo_lat] END) AS location
    FROM p4
),
enriched AS (
    SELECT *, location[1] AS longitude, location[2] AS latitude,
        CASE WHEN point IS NOT NULL THEN 'point' WHEN vertex IS NOT NULL THEN 'place'
             WHEN location IS NOT NULL THEN 'profile' ELSE 'none' END AS method
    FROM e
)
"""

CURRENT_POSTS = ENRICHED_POSTS + """
, cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
        FROM enriched
    ) WHERE rn = 1
),
ct AS (SELECT *, unnest(topics) AS topic FROM cur)
"""

POST_COLUMNS_SQL = """id, topics, text, source, retweet_count, favorite_count, hashtags_count,
    user_mentions_count, user_name, followers, friends, verified, geo_enabled, location,
    longitude, latitude, sensitive, lang, timestamp, date"""

ENRICH_POSTS_BATCH_SQL = ENRICHED_POSTS + "SELECT " + POST_COLUMNS_SQL + " FROM enriched"

LOCATED_POSTS_SQL = ENRICHED_POSTS + "SELECT " + POST_COLUMNS_SQL + " FROM enriched WHERE location IS NOT NULL"

ARCHIVE_UPSERT_BY_ID_SQL = CURRENT_POSTS + "SELECT " + POST_COLUMNS_SQL + " FROM cur"

RESOLVE_LOCATION_SQL = ENRICHED_POSTS + "SELECT kafka_partition, kafka_offset, location, method FROM enriched"

SPLIT_POINT_SQL = ENRICHED_POSTS + "SELECT kafka_partition, kafka_offset, longitude, latitude FROM enriched"

LOOKUP_LOCATIONS_SQL = ENRICHED_POSTS + """
SELECT kafka_partition, kafka_offset, address_key, c.address_key IS NOT NULL AS hit,
       c.lon AS geo_lon, c.lat AS geo_lat
FROM enriched LEFT JOIN imported c USING (address_key)
"""

NORMALIZE_ADDRESSES_SQL = ENRICHED_POSTS + """
SELECT DISTINCT profile_location AS location, address_key,
       """ + _BLANK.format(k="address_key") + """ AS blank
FROM enriched WHERE profile_location IS NOT NULL
"""

CACHE_MISSES_SQL = ENRICHED_POSTS + """
SELECT profile_key AS address_key, count(*)::BIGINT AS posts
FROM enriched
WHERE profile_key IS NOT NULL AND profile_key NOT IN (SELECT address_key FROM imported)
GROUP BY profile_key
"""

TOP_POSTS_PER_TOPIC_SQL = CURRENT_POSTS + """
SELECT topic, rank::INTEGER AS rank, id, retweet_count FROM (
    SELECT topic, id, retweet_count,
           row_number() OVER (PARTITION BY topic ORDER BY retweet_count DESC, id::HUGEINT ASC) AS rank
    FROM ct
) WHERE rank <= 10
"""

TOP_AUTHORS_PER_TOPIC_SQL = CURRENT_POSTS + """
SELECT topic, rank::INTEGER AS rank, user_name, posts FROM (
    SELECT topic, user_name, posts,
           row_number() OVER (PARTITION BY topic ORDER BY posts DESC, user_name ASC) AS rank
    FROM (SELECT topic, user_name, count(*)::BIGINT AS posts FROM ct GROUP BY ALL)
) WHERE rank <= 5
"""

LANGUAGE_MIX_PER_TOPIC_SQL = CURRENT_POSTS + """
SELECT topic, lang, count(*)::BIGINT AS posts FROM ct GROUP BY ALL
"""

SENSITIVE_SHARE_PER_TOPIC_SQL = CURRENT_POSTS + """
SELECT topic, count(*)::BIGINT AS posts, count_if(sensitive)::BIGINT AS sensitive_posts,
       count_if(sensitive) / count(*) AS share
FROM ct GROUP BY topic
"""

ENGAGEMENT_BY_TOPIC_DAY_SQL = CURRENT_POSTS + """
SELECT substr(date, 1, 10) AS day, topic, count(*)::BIGINT AS posts,
       sum(retweet_count)::BIGINT AS retweets, sum(favorite_count)::BIGINT AS favorites,
       sum(retweet_count) / count(*) AS avg_retweets
FROM ct GROUP BY ALL
"""

SOURCE_SHARE_BY_TOPIC_SQL = CURRENT_POSTS + """
SELECT topic, source, posts, posts / sum(posts) OVER (PARTITION BY topic) AS share
FROM (SELECT topic, source, count(*)::BIGINT AS posts FROM ct GROUP BY ALL)
"""

TOPIC_COOCCURRENCE_SQL = CURRENT_POSTS + """
, ordered AS (SELECT name, rule_order FROM topic_rules)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*)::BIGINT AS posts
FROM ct a JOIN ct b ON a.id = b.id AND a.topic <> b.topic
JOIN ordered oa ON oa.name = a.topic JOIN ordered ob ON ob.name = b.topic
WHERE oa.rule_order < ob.rule_order
GROUP BY ALL
"""

TOPIC_COUNTS_HOURLY_SQL = CURRENT_POSTS + """
SELECT make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour_start, topic, count(*)::BIGINT AS posts
FROM ct GROUP BY ALL
"""

LOCATION_METHOD_COUNTS_SQL = CURRENT_POSTS + """
SELECT m.method, count(cur.id)::BIGINT AS posts
FROM (VALUES ('point'), ('place'), ('profile'), ('none')) m(method)
LEFT JOIN cur ON cur.method = m.method
GROUP BY m.method
"""

MAP_POINTS_FEED_SQL = CURRENT_POSTS + """
SELECT id, topic, longitude, latitude, source, date FROM ct WHERE location IS NOT NULL
"""

VIEWPORT_POSTS_SQL = CURRENT_POSTS + """
SELECT id, longitude, latitude, topics FROM cur
WHERE longitude BETWEEN -10 AND 30 AND latitude BETWEEN 35 AND 60
"""

GRID_HEATMAP_SQL = CURRENT_POSTS + """
SELECT floor(longitude)::INTEGER AS cell_lon, floor(latitude)::INTEGER AS cell_lat, topic, count(*)::BIGINT AS posts
FROM ct WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY ALL
"""

TRACKED_VS_TAGGED_AUDIT_SQL = CURRENT_POSTS + """
SELECT tracked, len(topics) > 0 AS tagged, count(*)::BIGINT AS posts FROM cur GROUP BY ALL
"""

KEYWORD_HIT_COUNTS_SQL = CURRENT_POSTS + """
, kw AS (SELECT DISTINCT rule_order, name, unnest(keywords) AS keyword FROM topic_rules)
SELECT kw.rule_order, kw.name, kw.keyword, count(cur.id)::BIGINT AS posts
FROM kw LEFT JOIN cur ON contains(cur.lt, kw.keyword)
WHERE kw.keyword IS NOT NULL
GROUP BY ALL
"""

# -- more reports over current posts --------------------------------------------------

TOPIC_TREND_SLIDING_SQL = CURRENT_POSTS + """
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3600000) * 1000) AS window_end,
       topic, count(*)::BIGINT AS posts
FROM (SELECT topic, (ts_ms // 600000) * 600000 - i * 600000 AS s FROM ct, range(0, 6) t(i))
GROUP BY ALL
"""

AUTHOR_SESSIONS_SQL = CURRENT_POSTS + """
, gaps AS (
    SELECT user_name, ts_ms,
           CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) <= 1800000
                THEN 0 ELSE 1 END AS starts
    FROM cur
),
numbered AS (
    SELECT user_name, ts_ms,
           sum(starts) OVER (PARTITION BY user_name ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS session
    FROM gaps
)
SELECT user_name, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp(max(ts_ms) * 1000) AS session_end, count(*)::BIGINT AS posts
FROM numbered GROUP BY user_name, session
"""

UNLOCATED_REASONS_SQL = CURRENT_POSTS + """
, r AS (
    SELECT CASE WHEN profile_location IS NULL THEN 'no_profile'
                WHEN profile_key IS NULL THEN 'blank_key'
                WHEN hit AND (geo_lon IS NULL OR geo_lat IS NULL) THEN 'cache_negative'
                WHEN geo_lon IS NULL OR geo_lat IS NULL THEN 'unknown_address'
                ELSE 'zero_point' END AS reason
    FROM cur WHERE method = 'none'
)
SELECT m.reason, count(r.reason)::BIGINT AS posts
FROM (VALUES ('no_profile'), ('blank_key'), ('cache_negative'), ('unknown_address'), ('zero_point')) m(reason)
LEFT JOIN r USING (reason) GROUP BY m.reason
"""

NEAREST_PLACE_REVERSE_GEOCODE_SQL = CURRENT_POSTS + """
, d AS (
    SELECT cur.id, g.address_key,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(g.lat) - radians(cur.latitude)) / 2), 2)
               + cos(radians(cur.latitude)) * cos(radians(g.lat))
                 * pow(sin((radians(g.lon) - radians(cur.longitude)) / 2), 2)))) AS distance_km
    FROM cur, gazetteer g
    WHERE cur.method IN ('point', 'place') AND cur.longitude IS NOT NULL AND cur.latitude IS NOT NULL
)
SELECT id, arg_min(address_key, (distance_km, address_key)) AS address_key, min(distance_km) AS distance_km
FROM d GROUP BY id
"""

# -- rolling stores and store reports ---------------------------------------------------

ROLLING_WINDOWS_SQL = ENRICHED_POSTS + """
SELECT s.name AS sink_name, """ + POST_COLUMNS_SQL + """
FROM enriched, sink_registry s
WHERE s.time_minutes IS NOT NULL AND ts_ms >= 1778112000000 - s.time_minutes * 60000
"""

EXPIRE_ROLLING_STORES_SQL = ENRICHED_POSTS + """
SELECT s.name, s.time_minutes,
       count_if(e.ts_ms >= 1778112000000 - s.time_minutes * 60000)::BIGINT AS kept,
       count_if(e.ts_ms < 1778112000000 - s.time_minutes * 60000)::BIGINT AS removed
FROM sink_registry s, enriched e
WHERE s.time_minutes IS NOT NULL GROUP BY ALL
"""

TOPIC_LEADERBOARD_ROLLING_SQL = CURRENT_POSTS + """
, grid AS (
    SELECT s.name AS sink_name, s.time_minutes, t.name AS topic
    FROM sink_registry s, (SELECT DISTINCT name FROM topic_rules) t
    WHERE s.time_minutes IS NOT NULL
),
counted AS (
    SELECT grid.sink_name, grid.topic,
           count(ct.id)::BIGINT AS posts
    FROM grid LEFT JOIN ct
      ON ct.topic = grid.topic AND ct.ts_ms >= 1778112000000 - grid.time_minutes * 60000
    GROUP BY ALL
)
SELECT sink_name, topic, posts,
       dense_rank() OVER (PARTITION BY sink_name ORDER BY posts DESC)::INTEGER AS rank
FROM counted
"""

WRITE_TIME_PARTITIONED_SQL = ENRICHED_POSTS + """
SELECT substr(date, 1, 10) AS day, count(*)::BIGINT AS rows FROM enriched GROUP BY ALL
"""

WRITE_SEARCH_INDEX_SQL = ENRICHED_POSTS + """
SELECT s.name, (SELECT count(DISTINCT id) FROM enriched)::BIGINT AS documents
FROM sink_registry s WHERE s.engine = 'elasticsearch'
"""

WRITE_DOCUMENT_STORE_SQL = ENRICHED_POSTS + """
SELECT s.name, (SELECT count(*) FROM enriched)::BIGINT AS rows_written
FROM sink_registry s WHERE s.engine = 'mongo'
"""

FAN_OUT_SINKS_SQL = ENRICHED_POSTS + """
SELECT s.name, s.engine, s.engine IN ('elasticsearch', 'mongo', 'parquet') AS written,
       CASE WHEN s.engine IN ('elasticsearch', 'mongo', 'parquet')
            THEN (SELECT count(*) FROM enriched) ELSE 0 END::BIGINT AS rows_sent
FROM sink_registry s
"""

ENRICH_POSTS_STREAM_SQL = ENRICHED_POSTS + """
SELECT s.name AS sink_name, """ + POST_COLUMNS_SQL + """
FROM sink_registry s, enriched WHERE s.engine IN ('elasticsearch', 'mongo', 'parquet')
"""

TOPIC_COUNTS_RUNNING_STREAM_SQL = ENRICHED_POSTS + """
SELECT t.name AS topic, count(e.id)::BIGINT AS messages
FROM (SELECT DISTINCT name FROM topic_rules) t
LEFT JOIN (SELECT id, unnest(topics) AS topic FROM enriched) e ON e.topic = t.name
GROUP BY t.name
"""

DEDUPE_STREAM_BY_ID_SQL = ENRICHED_POSTS + """
SELECT id, arg_min(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_offset,
       min(kafka_ts) AS kafka_ts
FROM enriched GROUP BY id
"""

# -- geocoding ---------------------------------------------------------------------------

GEOCODE_ADDRESSES_SQL = ENRICHED_POSTS + """
, misses AS (
    SELECT DISTINCT profile_key AS address_key FROM enriched
    WHERE profile_key IS NOT NULL AND profile_key NOT IN (SELECT address_key FROM imported)
)
SELECT m.address_key, g.address_key IS NOT NULL AS found, g.lon, g.lat
FROM misses m LEFT JOIN gazetteer g USING (address_key)
"""

GEOCODE_INCREMENTAL_SQL = ENRICHED_POSTS + """
, misses AS (
    SELECT DISTINCT profile_key AS address_key FROM enriched
    WHERE profile_key IS NOT NULL AND profile_key NOT IN (SELECT address_key FROM imported)
)
SELECT address_key, lon, lat, false AS resolved_here FROM imported
UNION ALL
SELECT m.address_key, g.lon, g.lat, true AS resolved_here
FROM misses m LEFT JOIN gazetteer g USING (address_key)
"""

REJECT_ZERO_POINT_SQL = ENRICHED_POSTS + """
SELECT kafka_partition, kafka_offset, geo_lon, geo_lat,
       CASE WHEN geo_lon IS NOT NULL AND geo_lat IS NOT NULL AND NOT (geo_lon = 0 AND geo_lat = 0)
            THEN [geo_lon, geo_lat] END AS location
FROM enriched WHERE profile_key IS NOT NULL
"""

GEOCODE_CACHE_HIT_RATE_SQL = ENRICHED_POSTS + """
, l AS (SELECT profile_key, hit, (geo_lon IS NULL OR geo_lat IS NULL) AS neg FROM enriched WHERE profile_key IS NOT NULL)
SELECT count(*)::BIGINT AS lookups, count(DISTINCT profile_key)::BIGINT AS distinct_keys,
       count_if(hit)::BIGINT AS hits, count_if(hit AND neg)::BIGINT AS negative_hits,
       count_if(hit) / count(*) AS hit_rate
FROM l
"""

APPROX_TOP_LOCATIONS_SQL = ENRICHED_POSTS + """
, keyed AS (
    SELECT address_key, count(*)::BIGINT AS posts FROM enriched
    WHERE profile_location IS NOT NULL AND NOT """ + _BLANK.format(k="address_key") + """
    GROUP BY address_key
)
SELECT address_key, posts FROM keyed
WHERE posts >= (SELECT sum(posts) FROM keyed) * 0.005
ORDER BY posts DESC, address_key ASC LIMIT 20
"""

AUTHOR_LATEST_PROFILE_SQL = ENRICHED_POSTS + """
SELECT user_name,
       arg_max(followers, (ts_ms, kafka_ts, kafka_partition, kafka_offset)) AS followers,
       arg_max(friends, (ts_ms, kafka_ts, kafka_partition, kafka_offset)) AS friends,
       arg_max(verified, (ts_ms, kafka_ts, kafka_partition, kafka_offset)) AS verified,
       arg_max(geo_enabled, (ts_ms, kafka_ts, kafka_partition, kafka_offset)) AS geo_enabled,
       count(DISTINCT id)::BIGINT AS posts,
       make_timestamp(min(ts_ms) * 1000) AS first_seen, make_timestamp(max(ts_ms) * 1000) AS last_seen
FROM enriched GROUP BY user_name
"""

GEOCODE_FROM_RESPONSES_SQL = ENRICHED_POSTS + """
, updated AS (SELECT * FROM (""" + UPDATE_CACHE_SQL + """))
SELECT kafka_partition, kafka_offset, enriched.address_key,
       CASE WHEN u.lon IS NOT NULL AND u.lat IS NOT NULL AND NOT (u.lon = 0 AND u.lat = 0)
            THEN [u.lon, u.lat] END AS location
FROM enriched LEFT JOIN updated u ON u.address_key = enriched.profile_key
WHERE point IS NULL AND vertex IS NULL AND profile_location IS NOT NULL
"""
