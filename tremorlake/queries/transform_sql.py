"""Expected results of the processed-layer queries, expressed in DuckDB SQL."""

from tremorlake.queries.common_sql import (
    ENRICHABLE,
    FEATURES_CTE,
    GOLD_CTE,
    GOLD_COLUMNS,
    HISTORY_CTE,
    IN_TIME_RANGE,
    LINES_CTE,
    MEASURES,
    PROCESSED_CTE,
    PROCESSED_COLUMNS,
    cell_day_join_ctes,
    parse_json_object,
    new_records,
    snap_to_grid,
)

STANDARDIZE_QUAKES = f"""
WITH {HISTORY_CTE}
SELECT delivery_id, id, {snap_to_grid("h.latitude")} AS latitude, {snap_to_grid("h.longitude")} AS longitude,
    epoch_ms(time_ms - time_ms % 1000) AS quake_time, CAST(quake_time AS DATE) AS quake_date, magnitude, location,
    if({ENRICHABLE}, h.enrichment_key, NULL) AS enrichment_key
FROM history h WHERE coordinates IS NOT NULL AND time_ms IS NOT NULL
"""

STANDARDIZE_WEATHER = f"""
WITH {HISTORY_CTE}, {cell_day_join_ctes(records="(FROM weather_records WHERE quake_time IS NOT NULL)")}
SELECT enrichment_key, weather_latitude, weather_longitude, weather_time, weather_date, {MEASURES}
FROM weather WHERE weather_latitude + weather_longitude IS NOT NULL
"""

TRANSFORM_TO_PROCESSED = (
    f"WITH {HISTORY_CTE}, {cell_day_join_ctes()} SELECT {PROCESSED_COLUMNS} FROM pairs"
)

TRANSFORM_ONE_PER_EVENT = f"""{TRANSFORM_TO_PROCESSED}
QUALIFY row_number() OVER (
    PARTITION BY id, quake_time ORDER BY delivery_id DESC, abs(epoch_us(weather_time) - time_ms * 1000), enrichment_key
) = 1
"""

JOIN_FANOUT_BY_CELL_DAY = f"""
WITH {HISTORY_CTE}, {cell_day_join_ctes()}
SELECT quake_date, latitude, longitude, count(DISTINCT delivery_id) AS deliveries,
    count(DISTINCT enrichment_key) AS records,
    count(DISTINCT id) AS events, count(*) AS joined_rows, count(*) / (SELECT count(*) FROM pairs) AS share
FROM pairs GROUP BY quake_date, latitude, longitude HAVING records >= 2
"""

WEATHER_COVERAGE_BY_DAY = f"""
WITH {HISTORY_CTE}, {cell_day_join_ctes()},
matched AS (SELECT delivery_id, bool_or(enrichment_key = own_key) AS own FROM pairs GROUP BY delivery_id)
SELECT quake_date, count(*) AS deliveries, count(*) FILTER (own) AS with_own,
    count(*) FILTER (NOT own) AS with_borrowed,
    count(*) FILTER (own IS NULL) AS without_weather
FROM quakes LEFT JOIN matched USING (delivery_id) GROUP BY quake_date
"""

OWN_WEATHER_LOST_IN_JOIN = f"""
WITH {HISTORY_CTE}, {cell_day_join_ctes()}
SELECT delivery_id, enrichment_key, quake_date, latitude, longitude,
    CASE WHEN weather_date IS NULL OR weather_latitude + weather_longitude IS NULL THEN 'unusable_record'
        WHEN (latitude, longitude) <> (weather_latitude, weather_longitude) THEN 'other_cell'
        ELSE 'other_day' END AS cause
FROM quakes JOIN weather ON own_key = enrichment_key
WHERE delivery_id NOT IN (SELECT delivery_id FROM pairs WHERE own_key = enrichment_key)
"""

REGISTER_PROCESSED_TABLE = f"""
WITH {PROCESSED_CTE}
SELECT quake_date, count(*) AS row_count, count(DISTINCT id) AS event_count,
    min(quake_time) AS first_time, max(quake_time) AS last_time
FROM processed GROUP BY quake_date
"""

QUALITY_CHECK_REPORT = """
WITH findings(check_name, subject, value) AS (
    SELECT 'nulls', unnest(['id', 'quake_time', 'latitude', 'longitude']),
        count(*) - unnest([count(id), count(quake_time), count(latitude), count(longitude)])
    FROM processed_quakes
    UNION ALL
    SELECT 'duplicate_groups', 'id,quake_time', count(*)
    FROM (SELECT id FROM processed_quakes GROUP BY id, quake_time HAVING count(*) > 1)
    UNION ALL
    SELECT 'type', column_name, if(column_type = 'DOUBLE', 0, 1)
    FROM (DESCRIBE SELECT latitude, longitude, temperature_2m, magnitude FROM processed_quakes)
    UNION ALL
    SELECT 'row_count', '*', count(*) FROM processed_quakes
)
SELECT *, check_name = 'row_count' OR value = 0 AS ok FROM findings
"""

DUPLICATE_KEY_GROUPS = f"""
WITH {PROCESSED_CTE}
SELECT id, quake_time, count(*) AS row_count,
    count(DISTINCT (latitude, longitude, magnitude, location)) AS event_versions,
    count(DISTINCT (weather_time, {MEASURES})) AS weather_versions,
    CASE WHEN event_versions = 1 AND weather_versions = 1 THEN 'copies' WHEN weather_versions = 1 THEN 'revisions'
        WHEN event_versions = 1 THEN 'fan_out' ELSE 'both' END AS cause
FROM processed GROUP BY id, quake_time HAVING row_count > 1
"""

WORKFLOW_RAW_TO_GOLD = f"""
WITH {LINES_CTE}, {cell_day_join_ctes("lines")}, {GOLD_CTE} SELECT * FROM gold UNION ALL SELECT {GOLD_COLUMNS} FROM pairs
"""

DAILY_RUN_FEED_TO_DASHBOARD = f"""
WITH {FEATURES_CTE}, {new_records("features", done="SELECT '' WHERE false")}, {cell_day_join_ctes("features", "new_records")}
SELECT CAST(quake_date AS TIMESTAMP) AS quake_day, count(*) AS gold_rows, avg(magnitude) AS avg_magnitude,
    avg(temperature_2m) AS avg_temperature
FROM pairs WHERE {IN_TIME_RANGE} GROUP BY quake_day
"""


def _parse_number_leniently(json_path: str) -> str:
    is_json_number = f"json_type(doc, '{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    is_decimal_string = rf"regexp_full_match(doc ->> '{json_path}', '[+-]?\d+(\.\d+)?')"
    return f"CASE WHEN {is_json_number} OR {is_decimal_string} THEN TRY_CAST(doc ->> '{json_path}' AS DOUBLE) END"


TRANSFORM_INFERRED_SCHEMA = f"""
WITH lenient AS (
    SELECT line_id AS delivery_id, NULL AS enrichment_key, doc ->> '$.id' AS id,
        doc ->> '$.properties.place' AS location,
        {_parse_number_leniently("$.geometry.coordinates[0]")} AS longitude,
        {_parse_number_leniently("$.geometry.coordinates[1]")} AS latitude,
        {_parse_number_leniently("$.properties.mag")} AS magnitude,
        {_parse_number_leniently("$.properties.felt")} AS felt,
        CAST(trunc({_parse_number_leniently("$.properties.time")}) AS BIGINT) AS time_ms,
        (SELECT string_agg(key, ',' ORDER BY key) FROM json_each(doc, '$.properties') WHERE type <> 'NULL')
            AS property_names
    FROM (SELECT line_id, {parse_json_object("line")} AS doc FROM raw_lines)
), {cell_day_join_ctes("lenient", carry=", felt, property_names")}
SELECT id, latitude, longitude, quake_time, quake_date, magnitude, location, weather_time, {MEASURES}, felt,
    property_names
FROM pairs
"""
