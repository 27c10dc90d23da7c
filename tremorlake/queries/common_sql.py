"""DuckDB SQL fragments shared by the reference queries.

The queries read the snapshot tables through views of the same names and use 2024-01-31 as the current date. They favour
readability over performance, so that their implementation stays independent of the Spark code they test.
"""

TODAY = "DATE '2024-01-31'"
MEASURES = "temperature_2m, relative_humidity_2m, wind_speed_10m"
HAS_MEASURES = "temperature_2m IS NOT NULL AND relative_humidity_2m IS NOT NULL AND wind_speed_10m IS NOT NULL"
ENRICHABLE = "longitude IS NOT NULL AND latitude IS NOT NULL AND time_ms <> 0"
ON_GLOBE = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
IN_TIME_RANGE = "quake_time BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-01-31'"
_QUAKE_COLUMNS = "id, latitude, longitude, quake_time, quake_date, magnitude, location"
GOLD_COLUMNS = f"{_QUAKE_COLUMNS}, weather_time, weather_date, {MEASURES}"
PROCESSED_COLUMNS = f"{_QUAKE_COLUMNS}, weather_latitude, weather_longitude, weather_time, weather_date, {MEASURES}"
RECORD_COLUMNS = f"enrichment_key, quake_time, latitude, longitude, {MEASURES}"

_ISO_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d"


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def _round_decimal(value: str, digits: int) -> str:
    """Cast to a string first, so that rounding applies to the decimal representation rather than the binary one."""
    return f"round(TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 24)), {digits})"


def snap_to_grid(value: str) -> str:
    return f"CAST(CAST({_round_decimal(value, 2)} AS DECIMAL(18, 2)) AS DOUBLE)"


def to_hundredths(value: str) -> str:
    return f"CAST({_round_decimal(value, 2)} * 100 AS BIGINT)"


def label(value: str) -> str:
    return f"TRY_CAST({_round_decimal(value, 1)} AS DECIMAL(3, 1))"


def reading_time(text: str) -> str:
    pattern = _ISO_MINUTE_PATTERN + r"(:[0-5]\d)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST(rpad({text}, 19, ':00') AS TIMESTAMP) END"


def record_time(text: str) -> str:
    pattern = _ISO_MINUTE_PATTERN + r":[0-5]\d(\.\d{6})?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMP) END"


def metres(left: str, right: str) -> str:
    """Build an expression for the haversine distance in metres between the coordinates of two table aliases."""
    return f"""2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2)
    )))"""


def parse_json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def _extract_json_value(path: str, json_types: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ({json_types}) THEN TRY_CAST(doc ->> '{path}' AS {sql_type}) END"


_INTEGER = "'BIGINT', 'UBIGINT'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"

# Event columns extracted from a GeoJSON feature, which must be in a column named doc.
FEATURE_COLUMNS = f"""
    {_extract_json_value("$.id", "'VARCHAR'", "VARCHAR")} AS id,
    {_extract_json_value("$.geometry.coordinates[0]", _NUMBER, "DOUBLE")} AS longitude,
    {_extract_json_value("$.geometry.coordinates[1]", _NUMBER, "DOUBLE")} AS latitude,
    {_extract_json_value("$.properties.time", _INTEGER, "BIGINT")} AS time_ms,
    {_extract_json_value("$.properties.updated", _INTEGER, "BIGINT")} AS updated_ms,
    {_extract_json_value("$.properties.mag", _NUMBER, "DOUBLE")} AS magnitude,
    {_extract_json_value("$.properties.place", "'VARCHAR'", "VARCHAR")} AS location"""

_DERIVED_COLUMNS = """
    epoch_ms(time_ms) AS event_time,
    CAST(event_time AS DATE) AS event_date,
    coalesce(id, 'unknown') || '_' || strftime(event_time, '%Y-%m-%dT%H-%M-%S') AS enrichment_key"""

HISTORY_CTE = f"""history AS (
    SELECT delivery_id, {to_utc("arrived_at")} AS arrived_at, id, geometry.coordinates AS coordinates,
        coordinates[1] AS longitude, coordinates[2] AS latitude, coordinates[3] AS depth,
        properties.time AS time_ms, properties.updated AS updated_ms, properties.mag AS magnitude,
        properties.place AS location, properties.status AS status, properties.net AS net, properties.ids AS ids,
        {_DERIVED_COLUMNS}
    FROM raw_quakes
)"""

LAST_DELIVERIES_CTE = f"""{HISTORY_CTE}, last_deliveries AS (
    SELECT * FROM history WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC) = 1
)"""

LINES_CTE = f"""lines AS (
    SELECT line_id AS delivery_id, {to_utc("arrived_at")} AS arrived_at, doc IS NULL AS malformed, {FEATURE_COLUMNS},
        {_DERIVED_COLUMNS}
    FROM (SELECT *, {parse_json_object("line")} AS doc FROM raw_lines)
)"""

RESPONSES_CTE = f"""responses AS (
    SELECT fetch_id, feed_id, {to_utc("fetched_at")} AS fetched_at, {to_utc("start_time")} AS start_time,
        {to_utc("end_time")} AS end_time, CASE WHEN http_status = 200 THEN {parse_json_object("body")} END AS document
    FROM feed_responses
)"""

FEATURES_CTE = f"""{RESPONSES_CTE}, features AS (
    SELECT *, (fetch_id, position) AS delivery_id, {FEATURE_COLUMNS}, {_DERIVED_COLUMNS}
    FROM (
        SELECT fetch_id, fetched_at, unnest(elements) AS doc,
            CAST(generate_subscripts(elements, 1) - 1 AS INT) AS position
        FROM (SELECT *, json_extract(document, '$.features[*]') AS elements FROM responses)
    )
)"""

READINGS_CTE = f"""readings AS (
    SELECT response_id, CAST(place - 1 AS INT) AS position, source, latitude, longitude,
        hourly.time[place] AS time_text, {reading_time("time_text")} AS reading_time,
        hourly.temperature_2m[place] AS temperature_2m,
        hourly.relative_humidity_2m[place] AS relative_humidity_2m,
        hourly.wind_speed_10m[place] AS wind_speed_10m,
        place <= len(hourly.temperature_2m) AND place <= len(hourly.relative_humidity_2m)
            AND place <= len(hourly.wind_speed_10m) AS aligned
    FROM (
        SELECT *, unnest(generate_series(1, greatest(
            0, len(hourly.time), len(hourly.temperature_2m), len(hourly.relative_humidity_2m),
            len(hourly.wind_speed_10m)
        ))) AS place
        FROM weather_responses WHERE http_status = 200
    )
)"""

WEATHER_SOURCE_EXPR = (
    f"CASE WHEN event_date >= {TODAY} - 1 THEN 'forecast' ELSE 'archive' END"
)


def current_versions(events: str) -> str:
    """Build the ``current_versions`` CTE, which keeps the latest version of each event id."""
    return f"""current_versions AS (
    SELECT * FROM {events} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_ms DESC NULLS LAST, delivery_id DESC) = 1
)"""


def matches_cte(events_query: str, source: str = WEATHER_SOURCE_EXPR) -> str:
    """Build the ``matches`` CTE, which adds the response id and nearest reading to each row of ``events_query``."""
    return f"""{READINGS_CTE}, answered AS (
    SELECT e.*, (
        SELECT max(response_id) FROM weather_responses r
        WHERE http_status = 200 AND r.latitude = e.latitude AND r.longitude = e.longitude AND r.source = {source}
            AND (r.source = 'forecast' OR r.start_date = e.event_date)
    ) AS response_id
    FROM ({events_query}) e
), nearest AS (
    SELECT delivery_id, r.position, reading_time, aligned, {MEASURES},
        abs(date_diff('second', date_trunc('hour', event_time), reading_time)) AS distance_seconds
    FROM answered JOIN readings r USING (response_id)
    WHERE distance_seconds < 999 * 3600
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY distance_seconds, r.position) = 1
), matches AS (SELECT * FROM answered LEFT JOIN nearest USING (delivery_id))"""


def new_records(
    events: str,
    order: str = "DESC",
    done: str = "SELECT enrichment_key FROM weather_records",
) -> str:
    """Build the ``new_records`` CTE: one weather record per enrichment key in ``events`` that is not in ``done``.

    Each key is deduplicated to its first delivery when sorted by ``delivery_id`` in the ``order`` direction.
    """
    columns = "delivery_id, enrichment_key, latitude, longitude, time_ms, event_time, event_date"
    pending_query = f"SELECT {columns} FROM {events} WHERE {ENRICHABLE} AND enrichment_key NOT IN ({done})"
    return f"""{matches_cte(pending_query)}, new_records AS (
    SELECT enrichment_key,
        strftime(event_time, '%Y-%m-%dT%H:%M:%S')
        || if(time_ms % 1000 = 0, '', strftime(event_time, '.%f')) AS quake_time,
        latitude, longitude, {MEASURES}
    FROM matches WHERE {HAS_MEASURES}
    QUALIFY row_number() OVER (PARTITION BY enrichment_key ORDER BY delivery_id {order}) = 1
)"""


def cell_day_join_ctes(
    events: str = "history", records: str = "weather_records", carry: str = ""
) -> str:
    """Build the ``quakes`` and ``weather`` CTEs, and ``pairs``, their inner join on grid cell and date."""
    return f"""quakes AS (
    SELECT delivery_id, enrichment_key AS own_key, id, {snap_to_grid("e.latitude")} AS latitude,
        {snap_to_grid("e.longitude")} AS longitude,
        time_ms, epoch_ms(time_ms - time_ms % 1000) AS quake_time, CAST(quake_time AS DATE) AS quake_date,
        magnitude, location{carry}
    FROM {events} e WHERE e.latitude IS NOT NULL AND e.longitude IS NOT NULL AND time_ms IS NOT NULL
), weather AS (
    SELECT * EXCLUDE (quake_time, latitude, longitude),
        {snap_to_grid("latitude")} AS weather_latitude, {snap_to_grid("longitude")} AS weather_longitude,
        {record_time("quake_time")} AS weather_time, CAST(weather_time AS DATE) AS weather_date
    FROM {records}
), pairs AS (
    SELECT * FROM quakes JOIN weather
    ON latitude = weather_latitude AND longitude = weather_longitude AND quake_date = weather_date
)"""


def _utc_table_cte(cte_name: str, table: str) -> str:
    utc_columns = f"{to_utc('quake_time')} AS quake_time, {to_utc('weather_time')} AS weather_time"
    return f"{cte_name} AS (SELECT {GOLD_COLUMNS} FROM (SELECT * REPLACE ({utc_columns}) FROM {table}))"


GOLD_CTE = _utc_table_cte("gold", "gold_quakes")
PROCESSED_CTE = _utc_table_cte("processed", "processed_quakes")
GOLD_IN_RANGE_CTE = f"{GOLD_CTE}, shown AS (SELECT * FROM gold WHERE {IN_TIME_RANGE})"
