"""DuckDB reference SQL defining the expected results of the weather queries."""

from tremorlake.queries.common_sql import (
    ENRICHABLE,
    HAS_MEASURES,
    HISTORY_CTE,
    LINES_CTE,
    MEASURES,
    ON_GLOBE,
    READINGS_CTE,
    RECORD_COLUMNS,
    WEATHER_SOURCE_EXPR,
    TODAY,
    current_versions,
    matches_cte,
    metres,
    new_records,
    reading_time,
    record_time,
    to_utc,
)

_NOT_ENRICHED = "enrichment_key NOT IN (SELECT enrichment_key FROM weather_records)"

_LATEST_LINES_CTE = f"""{LINES_CTE}, latest_lines AS (
    SELECT * FROM lines WHERE CAST(arrived_at AS DATE) = (
        SELECT max(CAST(arrived_at AS DATE)) FROM lines WHERE CAST(arrived_at AS DATE) IN ({TODAY}, {TODAY} - 1)
    )
)"""

ENRICH_LATEST_LANDING = (
    f"WITH {_LATEST_LINES_CTE}, {new_records('latest_lines')} SELECT * FROM new_records"
)

ENRICHMENT_RUN_OUTCOMES = f"""
WITH {_LATEST_LINES_CTE}, {matches_cte("SELECT * FROM latest_lines")}
SELECT CASE WHEN malformed THEN 'malformed' WHEN ({ENRICHABLE}) IS NOT TRUE THEN 'invalid'
        WHEN NOT {_NOT_ENRICHED} THEN 'skipped' WHEN response_id IS NULL THEN 'lookup_failed'
        WHEN aligned IS NOT TRUE THEN 'no_match' WHEN {HAS_MEASURES} THEN 'enriched' ELSE 'incomplete' END AS outcome,
    count(*) AS line_count
FROM matches GROUP BY outcome
"""

ENRICH_BACKFILL_HISTORY = f"""
WITH {HISTORY_CTE}, {new_records("history")}
SELECT {RECORD_COLUMNS}, false AS is_new FROM weather_records UNION ALL SELECT *, true FROM new_records
"""

_RECORDS_AS_EVENTS = f"""
SELECT enrichment_key AS delivery_id, latitude, longitude, {record_time("quake_time")} AS event_time,
    CAST(event_time AS DATE) AS event_date
FROM weather_records"""

REFRESH_WEATHER_FROM_ARCHIVE = f"""
WITH {matches_cte(_RECORDS_AS_EVENTS, source="'archive'")},
archived AS (SELECT delivery_id AS enrichment_key, {MEASURES} FROM matches WHERE {HAS_MEASURES})
SELECT enrichment_key, quake_time, latitude, longitude,
    coalesce(a.temperature_2m, r.temperature_2m) AS temperature_2m,
    coalesce(a.relative_humidity_2m, r.relative_humidity_2m) AS relative_humidity_2m,
    coalesce(a.wind_speed_10m, r.wind_speed_10m) AS wind_speed_10m,
    a.temperature_2m IS NOT NULL AS refreshed
FROM weather_records r LEFT JOIN archived a USING (enrichment_key)
"""

LOOKUP_WEATHER_REQUESTS = f"""
WITH {HISTORY_CTE}, {matches_cte(f"SELECT * FROM history WHERE {ENRICHABLE} AND {_NOT_ENRICHED}")},
routed AS (SELECT *, {WEATHER_SOURCE_EXPR} AS source, if(source = 'archive', event_date, NULL) AS start_date FROM answered)
SELECT source, latitude, longitude, start_date, start_date AS end_date, if(source = 'forecast', 1, NULL) AS past_days,
    'temperature_2m,relative_humidity_2m,wind_speed_10m' AS hourly,
    count(DISTINCT enrichment_key) AS event_keys, max(response_id) AS response_id
FROM routed GROUP BY source, latitude, longitude, start_date
"""

MATCH_NEAREST_HOUR = f"""
WITH {HISTORY_CTE}, {matches_cte(f"SELECT * FROM history WHERE {ENRICHABLE}")}
SELECT delivery_id, response_id, position, reading_time, distance_seconds, {MEASURES}
FROM matches WHERE response_id IS NOT NULL
"""

COMPACT_WEATHER_STORE = rf"""
WITH parts AS (
    SELECT *, regexp_extract(
            enrichment_key, '(?s)^(.*)_(.{{13}})-(\d\d)-(\d\d)$', ['id', 'hour', 'minute', 'second']
        ) AS part,
        part['hour'] || ':' || part['minute'] || ':' || part['second'] AS key_text,
        {record_time("key_text")} AS key_time, {record_time("quake_time")} AS weather_time
    FROM weather_records
)
SELECT enrichment_key, if(key_time IS NULL, NULL, nullif(part['id'], 'unknown')) AS event_id, key_time, weather_time,
    CAST(weather_time AS DATE) AS weather_date, latitude, longitude, {MEASURES},
    (key_time = date_trunc('second', weather_time) AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND {HAS_MEASURES}) IS TRUE AS sound
FROM parts
"""

ORPHAN_WEATHER_RECORDS = f"""
WITH {HISTORY_CTE}, {LINES_CTE}, known AS (SELECT enrichment_key FROM history UNION SELECT enrichment_key FROM lines)
SELECT enrichment_key, {to_utc("written_at")} AS written_at, quake_time, latitude, longitude
FROM weather_records ANTI JOIN known USING (enrichment_key)
"""

FLATTEN_HOURLY_READINGS = f"""
WITH {READINGS_CTE} SELECT * EXCLUDE (aligned), reading_time IS NOT NULL AND {HAS_MEASURES} AS complete FROM readings
"""

WEATHER_RESPONSE_HEALTH = f"""
WITH series AS (
    SELECT source, CAST({to_utc("fetched_at")} AS DATE) AS fetch_date, http_status,
        [{reading_time("text")} FOR text IN coalesce(hourly.time, [])] AS times,
        coalesce(hourly.temperature_2m, []) AS t, coalesce(hourly.relative_humidity_2m, []) AS h,
        coalesce(hourly.wind_speed_10m, []) AS w, len(times) AS n
    FROM weather_responses
)
SELECT source, fetch_date,
    CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error' WHEN n = 0 THEN 'empty'
        WHEN len(t) <> n OR len(h) <> n OR len(w) <> n THEN 'ragged' WHEN list_count(times) < n THEN 'bad_times'
        WHEN times <> generate_series(times[1], times[1] + to_hours(n - 1), INTERVAL 1 HOUR) THEN 'irregular'
        WHEN list_count(t) + list_count(h) + list_count(w) < 3 * n THEN 'null_values' ELSE 'sound' END AS condition,
    count(*) AS responses, CAST(sum(n) AS BIGINT) AS readings
FROM series GROUP BY ALL
"""


def _latest_readings_cte(keys: str) -> str:
    return f"""{READINGS_CTE}, latest AS (
    SELECT * FROM readings WHERE reading_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {keys}, reading_time ORDER BY response_id DESC, position) = 1
)"""


FORECAST_ARCHIVE_ERROR = f"""
WITH {_latest_readings_cte("source, latitude, longitude")},
measured AS (UNPIVOT latest ON {MEASURES} INTO NAME measure VALUE value),
errors AS (
    SELECT measure, CAST(reading_time AS DATE) AS reading_date, f.value - a.value AS error
    FROM measured f JOIN measured a USING (measure, latitude, longitude, reading_time)
    WHERE f.source = 'forecast' AND a.source = 'archive'
)
SELECT measure, reading_date, count(*) AS pairs, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error,
    sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY measure, reading_date
"""

WEATHER_BEFORE_QUAKE = f"""
WITH {HISTORY_CTE}, {_latest_readings_cte("latitude, longitude")}
SELECT delivery_id, count(*) AS readings, avg(temperature_2m) AS avg_temperature,
    first(temperature_2m ORDER BY reading_time) FILTER (temperature_2m IS NOT NULL) AS first_temperature,
    last(temperature_2m ORDER BY reading_time) FILTER (temperature_2m IS NOT NULL) AS last_temperature,
    min(relative_humidity_2m) AS min_humidity, max(wind_speed_10m) AS max_wind
FROM history JOIN latest USING (latitude, longitude)
WHERE reading_time > event_time - INTERVAL 6 HOUR AND reading_time <= event_time
GROUP BY delivery_id
"""


def _closest_weather_cte(events: str) -> str:
    """Build the ``closest`` CTE: each event's nearest valid weather record within 50 km and three hours, if any."""
    return f"""usable AS (
    SELECT *, {record_time("quake_time")} AS time FROM weather_records WHERE {ON_GLOBE} AND {HAS_MEASURES}
), closest AS (
    SELECT delivery_id, r.enrichment_key, CAST(round({metres("e", "r")}) AS BIGINT) AS distance_m, {MEASURES}
    FROM {events} e JOIN usable r ON time BETWEEN event_time - INTERVAL 3 HOUR AND event_time + INTERVAL 3 HOUR
    WHERE distance_m <= 50000
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id ORDER BY distance_m, abs(epoch_us(time) - time_ms * 1000), r.enrichment_key
    ) = 1
)"""


NEAREST_WEATHER_FALLBACK = f"""
WITH {HISTORY_CTE}, waiting AS (SELECT * FROM history WHERE {ON_GLOBE} AND time_ms <> 0 AND {_NOT_ENRICHED}),
{_closest_weather_cte("waiting")}
SELECT * FROM (SELECT delivery_id FROM waiting) LEFT JOIN closest USING (delivery_id)
"""

EVENTS_WITH_BEST_WEATHER = f"""
WITH {HISTORY_CTE}, {current_versions("history")},
mapped AS (SELECT * FROM current_versions WHERE {ON_GLOBE} AND time_ms <> 0), {_closest_weather_cte("mapped")},
own AS (
    SELECT delivery_id, enrichment_key, NULL AS distance_m, {MEASURES}
    FROM mapped JOIN weather_records USING (enrichment_key) WHERE {HAS_MEASURES}
), best AS (
    SELECT *, 'own' AS source FROM own UNION ALL SELECT *, 'nearby' FROM closest ANTI JOIN own USING (delivery_id)
)
SELECT id, event_time, latitude, longitude, magnitude, location, coalesce(source, 'none') AS weather_source,
    best.enrichment_key, distance_m, {MEASURES}
FROM mapped LEFT JOIN best USING (delivery_id)
"""

EVENTS_AWAITING_WEATHER = f"""
WITH {HISTORY_CTE}
SELECT delivery_id, enrichment_key, event_time, {WEATHER_SOURCE_EXPR} AS source, latitude, longitude,
    if(source = 'archive', event_date, NULL) AS start_date
FROM history WHERE {ENRICHABLE} AND {_NOT_ENRICHED}
"""

WEATHER_RETRY_BACKLOG = f"""
SELECT source, latitude, longitude, if(source = 'archive', start_date, NULL) AS start_date, count(*) AS attempts,
    {to_utc("min(fetched_at)")} AS first_attempt, {to_utc("max(fetched_at)")} AS last_attempt,
    last(http_status ORDER BY response_id) AS last_status,
    coalesce(last_status = 429 OR last_status >= 500, true) AS worth_retrying
FROM weather_responses WHERE source IN ('forecast', 'archive')
GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (http_status = 200) = 0
"""
