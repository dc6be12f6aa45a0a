"""Independent SQL (DuckDB dialect) for the geocode cache and settings jobs."""

IMPORT_CACHE_SQL = """
SELECT key AS address_key,
       CASE WHEN ok THEN arr[1] END AS lon,
       CASE WHEN ok THEN arr[2] END AS lat
FROM (
    SELECT key, arr,
           coalesce(len(arr) = 2 AND arr[1] IS NOT NULL AND arr[2] IS NOT NULL, false) AS ok
    FROM (
        SELECT key,
               CASE WHEN json_type(jv) = 'ARRAY'
                         AND json_array_length(jv) = 2
                         AND json_type(jv, '$[0]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                         AND json_type(jv, '$[1]') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                    THEN [json_extract(jv, '$[0]')::DOUBLE, json_extract(jv, '$[1]')::DOUBLE] END AS arr
        FROM (SELECT key, CASE WHEN json_valid(value) THEN value END::JSON AS jv FROM geocode_cache)
    )
)
"""

EXTRACT_GEOCODES_SQL = """
SELECT address_key, requested_at,
       CASE WHEN positive THEN json_extract(jb, '$.results[0].geometry.location.lng')::DOUBLE END AS lon,
       CASE WHEN positive THEN json_extract(jb, '$.results[0].geometry.location.lat')::DOUBLE END AS lat,
       is_object AS cacheable
FROM (
    SELECT address_key, requested_at, jb,
           coalesce(json_type(jb) = 'OBJECT', false) AS is_object,
           coalesce(json_type(jb) = 'OBJECT'
                    AND json_extract_string(jb, '$.status') = 'OK'
                    AND json_array_length(jb, '$.results') > 0, false) AS positive
    FROM (SELECT address_key, requested_at, CASE WHEN json_valid(body) THEN body END::JSON AS jb
          FROM geocoder_responses)
)
"""

UPDATE_CACHE_SQL = """
WITH imported AS (""" + IMPORT_CACHE_SQL + """),
replies AS (""" + EXTRACT_GEOCODES_SQL + """),
entries AS (
    SELECT address_key, lon, lat, 0 AS src, NULL::TIMESTAMP AS replied_at FROM imported
    UNION ALL
    SELECT address_key, lon, lat, 1 AS src, requested_at AS replied_at FROM replies WHERE cacheable
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY address_key
        ORDER BY src DESC, replied_at DESC NULLS LAST, (lon IS NULL OR lat IS NULL) DESC, lon ASC, lat ASC
    ) AS rn
    FROM entries
)
SELECT address_key,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END AS lon,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END AS lat
FROM ranked WHERE rn = 1
"""

TRACK_PHRASES_SQL = """
SELECT rule_order, (pos - 1)::INTEGER AS pos, topics[pos] AS phrase
FROM (SELECT rule_order, topics, unnest(range(1, len(topics) + 1)) AS pos FROM topic_rules)
"""

LOAD_TOPIC_RULES_SQL = """
SELECT rule_order, name, topics, keywords FROM topic_rules ORDER BY rule_order
"""

LOAD_SINK_REGISTRY_SQL = """
SELECT name, engine, time_minutes, engine IN ('elasticsearch', 'mongo', 'parquet') AS supported
FROM sink_registry
"""

STALE_CACHE_ENTRIES_SQL = """
WITH imported AS (""" + IMPORT_CACHE_SQL + """)
SELECT c.address_key, c.lon AS cached_lon, c.lat AS cached_lat, g.lon AS gazetteer_lon, g.lat AS gazetteer_lat,
       2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(g.lat) - radians(c.lat)) / 2), 2)
           + cos(radians(c.lat)) * cos(radians(g.lat)) * pow(sin((radians(g.lon) - radians(c.lon)) / 2), 2)))) AS distance_km
FROM imported c JOIN gazetteer g USING (address_key)
WHERE c.lon IS NOT NULL AND c.lat IS NOT NULL AND (c.lon <> g.lon OR c.lat <> g.lat)
"""
