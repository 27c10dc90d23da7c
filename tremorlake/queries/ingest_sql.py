"""DuckDB reference SQL for the expected results of the feed and raw layer queries."""

from tremorlake.queries.common_sql import (
    HISTORY_CTE,
    LINES_CTE,
    RESPONSES_CTE,
    parse_json_object,
    to_utc,
)

INGEST_RUN_SUMMARY = f"""
WITH {RESPONSES_CTE}, sized AS (
    SELECT *, coalesce(json_type(document, '$.features'), 'NULL') AS kind,
        CAST(coalesce(json_array_length(document, '$.features'), 0) AS BIGINT) AS ingested
    FROM responses
)
SELECT fetch_id, feed_id,
    CASE WHEN document IS NULL OR kind NOT IN ('ARRAY', 'NULL') THEN 500 WHEN ingested > 0 THEN 200
        ELSE 204 END AS status_code,
    ingested
FROM sized
"""

FEED_COVERAGE_GAPS = f"""
WITH {RESPONSES_CTE}, windows AS (SELECT * FROM responses WHERE start_time < end_time),
covers AS (SELECT * FROM windows WHERE document IS NOT NULL),
spans AS (SELECT feed_id, min(start_time) AS span_start, max(end_time) AS span_end FROM windows GROUP BY feed_id),
starts AS (SELECT feed_id, span_start AS gap_start FROM spans UNION SELECT feed_id, end_time FROM covers),
gaps AS (
    SELECT feed_id, gap_start,
        coalesce((SELECT min(start_time) FROM covers c WHERE c.feed_id = s.feed_id AND start_time > gap_start),
            span_end) AS gap_end
    FROM starts s JOIN spans USING (feed_id)
    WHERE gap_start < span_end
        AND NOT EXISTS (FROM covers c WHERE c.feed_id = s.feed_id AND start_time <= gap_start AND gap_start < end_time)
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds FROM gaps
"""

PARSE_LANDED_LINES = f"""
WITH {LINES_CTE}
SELECT delivery_id AS line_id,
    CASE WHEN malformed THEN 'malformed' WHEN longitude IS NULL OR latitude IS NULL THEN 'no_position'
        WHEN coalesce(time_ms, 0) = 0 THEN 'no_time' ELSE 'ok' END AS status,
    id, longitude, latitude, event_time, magnitude, location
FROM lines
"""

RAW_SCHEMA_AUDIT = f"""
WITH RECURSIVE members(line_id, path, value) AS (
    SELECT line_id, NULL::VARCHAR, {parse_json_object("line")} FROM raw_lines
    UNION ALL
    SELECT line_id, coalesce(path || '.', '') || name,
        json_extract(value, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS name FROM members WHERE json_type(value) = 'OBJECT')
), typed AS (
    SELECT DISTINCT line_id, path,
        CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(coalesce(json_type(value), 'null')) END AS json_type
    FROM members WHERE path IS NOT NULL
)
SELECT path, json_type, count(*) AS line_count,
    {to_utc("min(arrived_at)")} AS first_seen, {to_utc("max(arrived_at)")} AS last_seen,
    count_if(json_type <> 'null') OVER (PARTITION BY path) > 1 AS conflicting
FROM typed JOIN raw_lines USING (line_id) GROUP BY path, json_type
"""

LATE_ARRIVAL_PROFILE = f"""
WITH {HISTORY_CTE}, arrivals AS (
    SELECT CAST(arrived_at AS DATE) AS arrival_date, event_date, event_date < arrival_date - 1 AS late,
        (epoch_us(arrived_at) - time_ms * 1000) / 1e6 AS delay
    FROM history WHERE time_ms <> 0
)
SELECT arrival_date, count(*) AS deliveries, count(*) FILTER (late) AS late_deliveries,
    count(DISTINCT event_date) FILTER (late) AS late_dates,
    quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM arrivals GROUP BY arrival_date
"""
