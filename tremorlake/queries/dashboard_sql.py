"""DuckDB reference SQL defining the expected results of the exact dashboard queries."""

from tremorlake.queries.common_sql import (
    GOLD_CTE,
    MEASURES,
    ON_GLOBE,
    GOLD_IN_RANGE_CTE,
    TODAY,
    to_hundredths,
    label,
)

EVENT_GEOMAP = f"""
WITH {GOLD_IN_RANGE_CTE} SELECT latitude, longitude, magnitude, quake_time FROM shown WHERE latitude + longitude IS NOT NULL
"""

AVG_MAGNITUDE_OVER_TIME = f"""
WITH {GOLD_IN_RANGE_CTE}
SELECT CAST(CAST(quake_time AS DATE) AS TIMESTAMP) AS quake_day, avg(magnitude) AS avg_magnitude
FROM shown GROUP BY quake_day ORDER BY quake_day
"""

MAGNITUDE_DISTRIBUTION = f"""
WITH {GOLD_IN_RANGE_CTE}
SELECT {label("shown.magnitude")} AS magnitude, count(*) AS quake_count
FROM shown GROUP BY shown.magnitude ORDER BY shown.magnitude NULLS LAST
"""

MAGNITUDE_DISTRIBUTION_BINNED = f"""
WITH {GOLD_IN_RANGE_CTE}
SELECT {label("magnitude")} AS magnitude, count(*) AS quake_count FROM shown GROUP BY 1 ORDER BY 1 NULLS LAST
"""

TEMPERATURE_VS_MAGNITUDE = f"""
WITH {GOLD_IN_RANGE_CTE}
SELECT temperature_2m, magnitude FROM shown WHERE temperature_2m + magnitude IS NOT NULL
ORDER BY temperature_2m DESC, magnitude
"""

DASHBOARD_REFRESH_EXPORT = " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, count(*) AS row_count,
        CAST(min({column}) AS DOUBLE) AS min_magnitude, CAST(max({column}) AS DOUBLE) AS max_magnitude
        FROM ({query})"""
    for panel, column, query in (
        ("geomap", "magnitude", EVENT_GEOMAP),
        ("trend", "avg_magnitude", AVG_MAGNITUDE_OVER_TIME),
        ("distribution", "magnitude", MAGNITUDE_DISTRIBUTION),
        ("temperature", "magnitude", TEMPERATURE_VS_MAGNITUDE),
    )
)

EXPORT_GOLD_CSV = f"WITH {GOLD_IN_RANGE_CTE} SELECT * FROM shown"

MAGNITUDE_BY_TIME_BUCKET = f"""
WITH {GOLD_CTE},
widened AS (SELECT *, unnest([15, 60, 360, 1440, 10080]) AS width_minutes FROM gold WHERE quake_time IS NOT NULL)
SELECT width_minutes, time_bucket(to_minutes(width_minutes), quake_time, TIMESTAMP '1970-01-01') AS bucket_start,
    count(*) AS quake_count, avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude
FROM widened GROUP BY width_minutes, bucket_start
"""

MAGNITUDE_TREND_ROLLING = f"""
WITH {GOLD_CTE}, events AS (
    SELECT CAST(quake_time AS DATE) AS day, max(magnitude) AS magnitude
    FROM gold WHERE id IS NOT NULL GROUP BY id, quake_time
), calendar AS (SELECT {TODAY} - CAST(unnest(generate_series(1, 30)) AS INT) AS quake_day)
SELECT quake_day, count(day) FILTER (day = quake_day) AS events,
    avg(magnitude) FILTER (day = quake_day) AS avg_magnitude,
    count(day) AS events_7d, avg(magnitude) AS avg_magnitude_7d
FROM calendar LEFT JOIN events ON day BETWEEN quake_day - 6 AND quake_day GROUP BY quake_day ORDER BY quake_day
"""

GEOMAP_GRID_LEVELS = f"""
WITH {GOLD_IN_RANGE_CTE}, sized AS (SELECT *, unnest([1000, 100, 10]) AS size FROM shown WHERE {ON_GLOBE})
SELECT size, CAST(floor({to_hundredths("latitude")} / size) AS INT) AS y,
    CAST(floor({to_hundredths("longitude")} / size) AS INT) AS x,
    count(*) AS row_count, count(DISTINCT (id, quake_time)) FILTER (id IS NOT NULL) AS event_count,
    max(magnitude) AS max_magnitude, max(quake_time) AS last_time
FROM sized GROUP BY size, y, x
"""

MOST_RECENT_QUAKES = f"""
WITH {GOLD_CTE}
SELECT CAST(row_number() OVER (ORDER BY quake_time DESC, id, latitude, longitude) AS INT) AS rank,
    id, quake_time, latitude, longitude, max(magnitude) AS magnitude, min(location) AS location
FROM gold WHERE id IS NOT NULL AND latitude + longitude IS NOT NULL AND quake_time <= {TODAY}
GROUP BY id, quake_time, latitude, longitude QUALIFY rank <= 100 ORDER BY rank
"""

STRONGEST_QUAKES_BY_REGION = f"""
WITH {GOLD_CTE}, events AS (
    SELECT coalesce(nullif(lower(trim(string_split(location, ',')[-1], ' ')), ''), 'unknown') AS region,
        id, quake_time, max(magnitude) AS magnitude
    FROM gold WHERE id IS NOT NULL AND quake_time IS NOT NULL AND magnitude IS NOT NULL GROUP BY ALL
)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY magnitude DESC, quake_time, id) AS INT) AS rank,
    id, quake_time, magnitude, count(*) OVER (PARTITION BY region) AS region_events
FROM events QUALIFY rank <= 3
"""

APPROX_BUSIEST_LOCATIONS = """
SELECT location, count(*) AS approx_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM gold_quakes WHERE location IS NOT NULL GROUP BY location QUALIFY approx_rows >= total_rows * 0.0015
"""

MAGNITUDE_BY_TEMPERATURE_BAND = f"""
WITH {GOLD_IN_RANGE_CTE}
SELECT CAST(floor(temperature_2m / 5) * 5 AS BIGINT) AS band_start, count(*) AS row_count,
    avg(magnitude) AS avg_magnitude,
    quantile_cont(magnitude, 0.5) AS median_magnitude, quantile_cont(magnitude, 0.9) AS p90_magnitude,
    max(magnitude) AS max_magnitude, stddev_samp(magnitude) AS stddev_magnitude
FROM shown WHERE temperature_2m + magnitude IS NOT NULL GROUP BY band_start ORDER BY band_start
"""

WEATHER_MAGNITUDE_CORRELATION = f"""
WITH {GOLD_IN_RANGE_CTE}, pairs AS (
    UNPIVOT (SELECT DISTINCT * FROM shown WHERE magnitude IS NOT NULL) ON {MEASURES} INTO NAME measure VALUE reading
), ranked AS (
    SELECT measure, magnitude, reading,
        rank() OVER (PARTITION BY measure ORDER BY magnitude)
            + count(*) OVER (PARTITION BY measure, magnitude) / 2 AS x,
        rank() OVER (PARTITION BY measure ORDER BY reading) + count(*) OVER (PARTITION BY measure, reading) / 2 AS y
    FROM pairs
)
SELECT measure, count(x) AS pairs,
    if(min(x) < max(x) AND min(y) < max(y), corr(magnitude, reading), NULL) AS pearson,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS spearman
FROM (SELECT unnest(string_split('{MEASURES}', ', ')) AS measure) LEFT JOIN ranked USING (measure) GROUP BY measure
"""

DASHBOARD_PERIOD_COMPARISON = """
WITH ranges(range_end, days) AS (
    VALUES (TIMESTAMP '2024-01-31', 30), (TIMESTAMP '2024-01-31', 7), (TIMESTAMP '2024-01-12 12:00:00', 1)
), periods AS (
    SELECT *, range_end - to_days(days) AS start, unnest(['current', 'previous']) AS period FROM ranges
)
SELECT range_end, days, period, count(quake_time) AS row_count,
    count(DISTINCT (id, quake_time)) FILTER (id IS NOT NULL) AS event_count, avg(magnitude) AS avg_magnitude,
    max(magnitude) AS max_magnitude, avg(temperature_2m) AS avg_temperature
FROM periods LEFT JOIN gold_quakes
    ON quake_time BETWEEN start - to_days(days) AND range_end AND (quake_time >= start) = (period = 'current')
GROUP BY ALL
"""
