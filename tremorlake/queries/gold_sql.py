"""DuckDB reference SQL for the expected results of the gold table queries."""

from tremorlake.queries.common_sql import (
    GOLD_CTE,
    GOLD_COLUMNS,
    HISTORY_CTE,
    IN_TIME_RANGE,
    MEASURES,
    PROCESSED_CTE,
    cell_day_join_ctes,
    current_versions,
    to_utc,
)

_LAYER_CTES = f"{GOLD_CTE}, {PROCESSED_CTE}"
_KEY_JOIN_CONDITION = (
    "g.id IS NOT DISTINCT FROM p.id AND g.quake_time IS NOT DISTINCT FROM p.quake_time"
)

PUBLISH_GOLD_APPEND = (
    f"WITH {_LAYER_CTES} SELECT * FROM gold UNION ALL SELECT * FROM processed"
)

PUBLISH_GOLD_NEW_ONLY = f"""
WITH {_LAYER_CTES} SELECT * FROM gold UNION ALL SELECT * FROM processed p WHERE NOT EXISTS (FROM gold g WHERE {_KEY_JOIN_CONDITION})
"""

PUBLISH_GOLD_GATED = f"""
WITH {_LAYER_CTES}
SELECT *, CASE WHEN id IS NULL OR quake_time IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'null_key'
    WHEN count(*) OVER (PARTITION BY id, quake_time) > 1 THEN 'duplicate_key'
    WHEN EXISTS (FROM gold g WHERE {_KEY_JOIN_CONDITION}) THEN 'already_published' ELSE 'published' END AS verdict
FROM processed p
"""

MERGE_PROCESSED_INTO_GOLD = f"""
WITH {_LAYER_CTES}, chosen AS (
    SELECT * FROM processed WHERE id IS NOT NULL AND quake_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, quake_time ORDER BY abs(epoch_us(weather_time) - epoch_us(quake_time)), {GOLD_COLUMNS}
    ) = 1
)
SELECT * FROM chosen UNION ALL SELECT * FROM gold ANTI JOIN chosen USING (id, quake_time)
"""

COMPACT_GOLD_REPEATS = (
    f"WITH {GOLD_CTE} SELECT *, count(*) AS copies FROM gold GROUP BY ALL"
)


def _rows_per_key_sql(layer: str) -> str:
    distinct_rows = f"list_sort(list(DISTINCT {layer}))"
    return f"SELECT quake_date, id, quake_time, count(*) AS n, {distinct_rows} AS rows FROM {layer} GROUP BY ALL"


RECONCILE_PROCESSED_GOLD = f"""
WITH {_LAYER_CTES}, p AS ({_rows_per_key_sql("processed")}), g AS ({_rows_per_key_sql("gold")})
SELECT coalesce(p.quake_date, g.quake_date) AS quake_date,
    CAST(coalesce(sum(p.n), 0) AS BIGINT) AS processed_rows, CAST(coalesce(sum(g.n), 0) AS BIGINT) AS gold_rows,
    count(*) FILTER (g.n IS NULL) AS only_processed, count(*) FILTER (p.n IS NULL) AS only_gold,
    count(*) FILTER (p.rows IS NOT DISTINCT FROM g.rows) AS same_keys,
    count(*) FILTER (p.n > 0 AND g.n > 0 AND p.rows IS DISTINCT FROM g.rows) AS changed_keys
FROM p FULL JOIN g ON p.quake_date IS NOT DISTINCT FROM g.quake_date AND {_KEY_JOIN_CONDITION}
GROUP BY 1
"""

GOLD_COLUMN_PROFILE = f"""
WITH limits(column_name, low, high) AS (
    VALUES ('latitude', -90, 90), ('longitude', -180, 180), ('magnitude', -3, 10), ('temperature_2m', -90, 60),
        ('relative_humidity_2m', 0, 100), ('wind_speed_10m', 0, 500)
), cells AS (
    FROM gold_quakes UNPIVOT INCLUDE NULLS (value FOR column_name IN (latitude, longitude, magnitude, {MEASURES}))
)
SELECT quake_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
    count(*) FILTER (value < low OR value > high) AS out_of_range
FROM cells JOIN limits USING (column_name) GROUP BY quake_date, column_name
"""

DAILY_MEAN_REPEAT_BIAS = f"""
WITH {GOLD_CTE}, events AS (
    SELECT CAST(quake_time AS DATE) AS quake_day, count(*) AS n, sum(magnitude) AS total,
        avg(DISTINCT magnitude) AS mean
    FROM gold WHERE id IS NOT NULL AND quake_time IS NOT NULL AND magnitude IS NOT NULL GROUP BY id, quake_time
)
SELECT quake_day, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS event_count, sum(total) / sum(n) AS row_mean,
    avg(mean) AS event_mean, max(n) AS max_rows_per_event
FROM events GROUP BY quake_day
"""

PUBLISH_GOLD_CATALOG = f"""
WITH {_LAYER_CTES}
SELECT quake_date, count(*) FILTER (is_old) AS rows_before, count(*) AS rows_after, count(DISTINCT id) AS event_count,
    avg(magnitude) AS avg_magnitude, avg(temperature_2m) AS avg_temperature
FROM (SELECT *, true AS is_old FROM gold UNION ALL SELECT *, false FROM processed) GROUP BY quake_date
"""

CLUSTER_GOLD_BY_TIME = f"""
WITH {GOLD_CTE}
SELECT quake_date, count(*) AS row_count, min(quake_time) AS min_time, max(quake_time) AS max_time,
    count(quake_time) FILTER (CAST(quake_time AS DATE) IS DISTINCT FROM quake_date) AS misdated_rows,
    count(*) FILTER (quake_time BETWEEN '2024-01-12 04:00:00' AND '2024-01-12 05:00:00') AS hour_rows,
    count(*) FILTER ({IN_TIME_RANGE}) AS month_rows
FROM gold GROUP BY quake_date
"""


def _gold_state_sql(run: int, until: str) -> str:
    """Build a subquery that recomputes one gold row per event from all data that arrived before ``until``."""
    events = f"(FROM history WHERE arrived_at < TIMESTAMP '{until}')"
    weather_records = (
        f"(FROM weather_records WHERE {to_utc('written_at')} < TIMESTAMP '{until}')"
    )
    return f"""(
    WITH {current_versions(events)}, {cell_day_join_ctes("current_versions", weather_records)}
    SELECT {run} AS run, id, struct_pack({GOLD_COLUMNS}) AS gold_row FROM pairs
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY abs(epoch_us(weather_time) - time_ms * 1000), enrichment_key
    ) = 1
)"""


_RUN_STATE_QUERIES = map(
    _gold_state_sql,
    range(1, 5),
    ("2024-01-11", "2024-01-22", "2024-01-31", "9999-01-01"),
)

SYNC_GOLD_WITH_REVISIONS = f"""
WITH {HISTORY_CTE}, states AS ({" UNION ALL ".join(_RUN_STATE_QUERIES)})
SELECT run, CASE WHEN was IS NULL THEN 'insert' WHEN gold_row IS NULL THEN 'delete' ELSE 'update' END AS change,
    unnest(coalesce(gold_row, was))
FROM states FULL JOIN (SELECT run + 1 AS run, id, gold_row AS was FROM states WHERE run < 4) USING (run, id)
WHERE gold_row IS DISTINCT FROM was
"""
