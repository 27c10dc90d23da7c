"""DuckDB reference SQL for the expected results of the streaming queries once all input is processed."""

from tremorlake.queries.common_sql import (
    ENRICHABLE,
    GOLD_CTE,
    HISTORY_CTE,
    LINES_CTE,
    MEASURES,
    PROCESSED_CTE,
    RECORD_COLUMNS,
    cell_day_join_ctes,
    current_versions,
    new_records,
    snap_to_grid,
    to_utc,
)

STREAM_LANDING_DELIVERY = f"SELECT strftime({to_utc('arrived_at')}, '%Y/%m/%d') AS folder, line FROM raw_lines"

STREAM_LANDING_HEALTH = f"""
WITH {LINES_CTE}, checked AS (SELECT *, ({ENRICHABLE}) IS TRUE AS usable FROM lines)
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS lines,
    count(*) FILTER (checked.malformed) AS malformed,
    count(*) FILTER (NOT checked.malformed AND NOT usable) AS invalid,
    count(*) FILTER (usable AND event_date < CAST(arrived_at AS DATE) - 1) AS late,
    count(*) FILTER (usable AND magnitude IS NULL) AS no_magnitude
FROM checked GROUP BY arrival_hour
"""

STREAM_INCREMENTAL_ENRICHMENT = f"WITH {HISTORY_CTE}, {new_records('history', order='ASC')} SELECT * FROM new_records"

STREAM_LATEST_VERSIONS = f"""
WITH {LINES_CTE}, {current_versions("lines")}
SELECT id, delivery_id AS line_id, updated_ms, time_ms, magnitude, longitude, latitude FROM current_versions
"""

STREAM_DAILY_MAGNITUDE = f"""
WITH {HISTORY_CTE}, {current_versions("history")}
SELECT event_date AS quake_day, count(*) AS events, avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude
FROM current_versions WHERE time_ms <> 0 GROUP BY quake_day
"""

STREAM_QUAKE_WEATHER_JOIN = f"""
WITH {HISTORY_CTE}, {cell_day_join_ctes()}
SELECT delivery_id, enrichment_key, id, latitude, longitude, quake_time, magnitude, weather_time, {MEASURES} FROM pairs
"""

STREAM_PUBLISH_GOLD = f"""
WITH {GOLD_CTE}, {PROCESSED_CTE} SELECT * FROM gold UNION ALL (SELECT * FROM processed EXCEPT SELECT * FROM gold)
"""

STREAM_CELL_BURSTS = f"""
WITH {HISTORY_CTE}, sightings AS (
    SELECT {snap_to_grid("h.latitude")} AS latitude, {snap_to_grid("h.longitude")} AS longitude, delivery_id, id, event_time, time_ms,
        magnitude
    FROM history h WHERE id IS NOT NULL AND {ENRICHABLE}
), compared AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY latitude, longitude ORDER BY time_ms, delivery_id) AS pause_ms
    FROM sightings
), numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 3600000) OVER (PARTITION BY latitude, longitude ORDER BY time_ms) AS burst
    FROM compared
)
SELECT latitude, longitude, min(event_time) AS first_time, max(event_time) AS last_time, count(DISTINCT id) AS events,
    max(magnitude) AS max_magnitude
FROM numbered GROUP BY latitude, longitude, burst HAVING events >= 3
"""

STREAM_LANDING_TO_GOLD = f"""
WITH {LINES_CTE}, {new_records("lines", "ASC")},
store AS (SELECT {RECORD_COLUMNS} FROM weather_records UNION ALL SELECT {RECORD_COLUMNS} FROM new_records),
{cell_day_join_ctes("lines", "store")}
SELECT quake_date, count(*) AS gold_rows, avg(magnitude) AS avg_magnitude, avg(temperature_2m) AS avg_temperature
FROM pairs GROUP BY quake_date
"""
