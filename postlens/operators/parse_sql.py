"""Independent SQL (DuckDB dialect) for message classification and post fields.

`CONFORMED_MESSAGES` is a WITH clause that classifies every row of
`post_messages` with DuckDB's own JSON functions; the statements below select
from it.  The tests run them over the same tables and compare with the Spark
jobs.
"""

CONFORMED_MESSAGES = """
WITH m AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM post_messages
),
f AS (
    SELECT *,
        j IS NOT NULL AS is_object,
        json_exists(j, '$.text') OR json_exists(j, '$.user') AS has_post_key,
        CASE json_type(j, '$.timestamp_ms')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.timestamp_ms')
            WHEN 'UBIGINT' THEN json_extract(j, '$.timestamp_ms')::VARCHAR
            WHEN 'BIGINT' THEN json_extract(j, '$.timestamp_ms')::VARCHAR
        END AS ts_text,
        CASE
            WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.id')::VARCHAR
            WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id')
        END AS id_text,
        coalesce(
            json_extract_string(j, '$.extended_tweet.full_text'),
            json_extract_string(j, '$.retweeted_status.extended_tweet.full_text'),
            json_extract_string(j, '$.text')
        ) AS resolved_text
    FROM m
),
c AS (
    SELECT *,
        CASE
            WHEN NOT is_object THEN 'not_json'
            WHEN NOT has_post_key THEN 'not_post'
            WHEN ts_text IS NULL OR NOT regexp_full_match(ts_text, '[0-9]+')
                 OR TRY_CAST(ts_text AS HUGEINT) > 253402300799999 THEN 'bad_timestamp'
            WHEN id_text IS NULL OR NOT regexp_full_match(id_text, '[0-9]+')
                 OR resolved_text IS NULL
                 OR coalesce(json_type(j, '$.source'), '') <> 'VARCHAR'
                 OR coalesce(json_type(j, '$.entities.hashtags'), '') <> 'ARRAY'
                 OR coalesce(json_type(j, '$.entities.user_mentions'), '') <> 'ARRAY'
                 OR coalesce(json_type(j, '$.user.screen_name'), '') <> 'VARCHAR'
                 OR coalesce(json_type(j, '$.user.verified'), '') <> 'BOOLEAN'
                 OR coalesce(json_type(j, '$.user.geo_enabled'), '') <> 'BOOLEAN'
                 OR coalesce(json_type(j, '$.retweet_count'), '') NOT IN ('UBIGINT', 'BIGINT')
                 OR coalesce(json_type(j, '$.favorite_count'), '') NOT IN ('UBIGINT', 'BIGINT')
                 OR coalesce(json_type(j, '$.user.followers_count'), '') NOT IN ('UBIGINT', 'BIGINT')
                 OR coalesce(json_type(j, '$.user.friends_count'), '') NOT IN ('UBIGINT', 'BIGINT')
                 THEN 'missing_field'
            WHEN json_extract(j, '$.retweet_count')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647
                 OR json_extract(j, '$.favorite_count')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647
                 OR json_extract(j, '$.user.followers_count')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647
                 OR json_extract(j, '$.user.friends_count')::HUGEINT NOT BETWEEN -2147483648 AND 2147483647
                 THEN 'out_of_range'
        END AS reason
    FROM f
),
v AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, j, id_text AS id, resolved_text AS text,
           ts_text AS timestamp, ts_text::BIGINT AS ts_ms
    FROM c WHERE reason IS NULL
)
"""

CONFORM_POSTS_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset, reason IS NULL AS valid, reason FROM c
"""

PARSE_POSTS_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset,
       CASE WHEN NOT is_object THEN 'invalid_json' WHEN NOT has_post_key THEN 'notice' ELSE 'post' END AS kind,
       id_text AS post_id, ts_text AS timestamp_ms
FROM c
"""

REJECTED_MESSAGES_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset, kafka_ts, value, reason FROM c WHERE reason IS NOT NULL
"""

RESOLVE_TEXT_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset, text FROM v
"""

CLASSIFY_SOURCE_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset,
       CASE WHEN lower(s) LIKE '%android%' THEN 'Android'
            WHEN lower(s) LIKE '%iphone%' THEN 'iPhone'
            WHEN contains(s, 'Web Client') THEN 'Web Client'
            ELSE 'Otros' END AS source
FROM (SELECT kafka_partition, kafka_offset, json_extract_string(j, '$.source') AS s FROM v)
"""

PROJECT_POST_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset, id,
       json_extract(j, '$.retweet_count')::INTEGER AS retweet_count,
       json_extract(j, '$.favorite_count')::INTEGER AS favorite_count,
       json_extract_string(j, '$.lang') AS lang
FROM v
"""

COUNT_ENTITIES_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset,
       json_array_length(j, '$.entities.hashtags')::INTEGER AS hashtags_count,
       json_array_length(j, '$.entities.user_mentions')::INTEGER AS user_mentions_count
FROM v
"""

FLATTEN_AUTHOR_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset,
       json_extract_string(j, '$.user.screen_name') AS user_name,
       json_extract(j, '$.user.followers_count')::INTEGER AS followers,
       json_extract(j, '$.user.friends_count')::INTEGER AS friends,
       json_extract(j, '$.user.verified')::BOOLEAN AS verified,
       json_extract(j, '$.user.geo_enabled')::BOOLEAN AS geo_enabled
FROM v
"""

FLAG_SENSITIVE_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset,
       coalesce(CASE WHEN json_type(j, '$.possibly_sensitive') = 'BOOLEAN'
                     THEN json_extract(j, '$.possibly_sensitive')::BOOLEAN END, false) AS sensitive
FROM v
"""

FORMAT_EVENT_TIME_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset, timestamp,
       strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S') AS date
FROM v
"""

LATE_ARRIVALS_REPORT_SQL = CONFORMED_MESSAGES + """
SELECT kafka_partition, kafka_offset, id,
       make_timestamp(ts_ms * 1000) AS event_time, kafka_ts,
       ((epoch_us(kafka_ts) - ts_ms * 1000) // 60000000)::BIGINT AS delay_minutes
FROM v
WHERE epoch_us(kafka_ts) - ts_ms * 1000 > 3600000000
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT arg_min(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_offset,
       value, count(*)::BIGINT AS copies
FROM post_messages GROUP BY value
"""

REJECTED_REASON_COUNTS_SQL = CONFORMED_MESSAGES + """
SELECT date_trunc('hour', kafka_ts) AS hour_start, reason, count(*)::BIGINT AS messages
FROM c WHERE reason IS NOT NULL GROUP BY ALL
"""

# Lower-cased text as Spark lowers it: a capital dotted I becomes i followed
# by a combining dot, which is spelled out before DuckDB's lower.
_LOWERED = "lower(replace(text, 'İ', 'i̇'))"

TAG_TOPICS_SQL = CONFORMED_MESSAGES + """
, rules AS (
    SELECT list(struct_pack(name := name, keywords := keywords) ORDER BY rule_order) AS r FROM topic_rules
)
SELECT kafka_partition, kafka_offset,
       coalesce([x.name FOR x IN (SELECT r FROM rules)
                 IF len([k FOR k IN x.keywords IF contains(lt, k)]) > 0], []) AS topics
FROM (SELECT kafka_partition, kafka_offset, """ + _LOWERED + """ AS lt FROM v)
"""

FILTER_TRACKED_SQL = CONFORMED_MESSAGES + """
, phrases AS (
    SELECT list(w) AS ws FROM (
        SELECT list_filter(regexp_split_to_array(lower(p), '[^\\p{L}\\p{N}]+'), lambda t: t <> '') AS w
        FROM (SELECT unnest(topics) AS p FROM topic_rules)
    ) WHERE len(w) > 0
)
SELECT kafka_partition, kafka_offset, id
FROM (
    SELECT kafka_partition, kafka_offset, id,
           list_filter(regexp_split_to_array(""" + _LOWERED + """, '[^\\p{L}\\p{N}]+'), lambda t: t <> '') AS toks
    FROM v
)
WHERE len([w FOR w IN (SELECT ws FROM phrases) IF list_has_all(toks, w)]) > 0
"""

READ_POST_MESSAGES_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts, value FROM post_messages
"""

PUBLISH_RAW_SQL = """
SELECT kafka_partition, kafka_offset, value FROM post_messages
"""

PUBLISH_TRACKED_POSTS_SQL = CONFORMED_MESSAGES + """
, phrases AS (
    SELECT list(w) AS ws FROM (
        SELECT list_filter(regexp_split_to_array(lower(p), '[^\\p{L}\\p{N}]+'), lambda t: t <> '') AS w
        FROM (SELECT unnest(topics) AS p FROM topic_rules)
    ) WHERE len(w) > 0
)
SELECT kafka_partition, kafka_offset, value
FROM (
    SELECT kafka_partition, kafka_offset, value,
           list_filter(regexp_split_to_array(lower(replace(resolved_text, 'İ', 'i̇')), '[^\\p{L}\\p{N}]+'),
                       lambda t: t <> '') AS toks
    FROM f WHERE is_object AND resolved_text IS NOT NULL
)
WHERE len([w FOR w IN (SELECT ws FROM phrases) IF list_has_all(toks, w)]) > 0
"""
