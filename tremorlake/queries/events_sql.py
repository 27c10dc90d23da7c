"""DuckDB reference SQL for the expected results of the event queries."""

from tremorlake.queries.common_sql import (
    GOLD_CTE,
    HISTORY_CTE,
    LAST_DELIVERIES_CTE,
    ON_GLOBE,
    current_versions,
    to_hundredths,
    label,
    metres,
    snap_to_grid,
)

LATEST_EVENT_VERSIONS = f"""
WITH {HISTORY_CTE}, {current_versions("history")}
SELECT id, delivery_id, event_time, longitude, latitude, depth, magnitude, location, status, deliveries
FROM current_versions JOIN (SELECT id, count(*) AS deliveries FROM history GROUP BY id) USING (id)
"""

EVENT_REVISION_HISTORY = f"""
WITH {HISTORY_CTE}, compared AS (
    SELECT *, (magnitude, longitude, latitude, time_ms) AS state,
        row_number() OVER in_order = 1 OR state IS DISTINCT FROM lag(state) OVER in_order AS opens
    FROM history WHERE id IS NOT NULL WINDOW in_order AS (PARTITION BY id ORDER BY arrived_at, delivery_id)
), numbered AS (
    SELECT *, CAST(count_if(opens) OVER (PARTITION BY id ORDER BY arrived_at, delivery_id) AS INT) AS version
    FROM compared
)
SELECT id, version, magnitude, longitude, latitude, time_ms, min(arrived_at) AS valid_from,
    lead(min(arrived_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS deliveries
FROM numbered GROUP BY id, version, magnitude, longitude, latitude, time_ms
"""

REDELIVERY_PROFILE = f"""
WITH {HISTORY_CTE}, compared AS (
    SELECT CAST(arrived_at AS DATE) AS arrival_date,
        coalesce(CAST(updated_ms AS HUGEINT), -(1::HUGEINT << 70)) AS version,
        max(version) OVER (
            PARTITION BY id ORDER BY arrived_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS known
    FROM history WHERE id IS NOT NULL
)
SELECT arrival_date, count(*) AS deliveries, count(*) FILTER (known IS NULL) AS new_events,
    count(*) FILTER (version > known) AS revisions, count(*) FILTER (version = known) AS repeats,
    count(*) FILTER (version < known) AS outdated
FROM compared GROUP BY arrival_date
"""

REVISION_DRIFT_BY_NETWORK = f"""
WITH {HISTORY_CTE}, reports AS (
    SELECT *, if(magnitude BETWEEN -3 AND 10, magnitude, NULL) AS size,
        ({snap_to_grid("latitude")}, {snap_to_grid("longitude")}, event_date) AS cell_day
    FROM history
), {current_versions("reports")},
firsts AS (SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, delivery_id) = 1)
SELECT c.net, count(*) AS events, count(*) FILTER (c.cell_day IS DISTINCT FROM f.cell_day) AS moved_cell_or_day,
    count(*) FILTER (c.size <> f.size) AS changed_magnitude, avg(c.size - f.size) AS mean_change,
    avg(abs(c.size - f.size)) AS mean_abs_change, max(abs(c.size - f.size)) AS max_abs_change
FROM current_versions c JOIN firsts f USING (id) GROUP BY c.net
"""

EVENT_ALIAS_GROUPS = f"""
WITH RECURSIVE {HISTORY_CTE}, named AS (
    SELECT * FROM (SELECT delivery_id, unnest([id] || string_split(coalesce(ids, ''), ',')) AS alias FROM history)
    WHERE alias <> ''
), links AS (SELECT DISTINCT a.alias AS one, b.alias AS other FROM named a JOIN named b USING (delivery_id)),
reached(alias, other) AS (
    SELECT one, other FROM links UNION SELECT alias, links.other FROM reached JOIN links ON one = reached.other
), grouped AS (SELECT alias, min(other) AS event_id, count(*) AS aliases FROM reached GROUP BY alias),
counted AS (
    SELECT event_id, count(DISTINCT delivery_id) AS deliveries, max(delivery_id) AS last_delivery_id
    FROM named JOIN grouped USING (alias) GROUP BY event_id
)
SELECT * FROM grouped JOIN counted USING (event_id)
"""

MAGNITUDE_FREQUENCY_BY_NETWORK = f"""
WITH {LAST_DELIVERIES_CTE},
labelled AS (SELECT net, {label("magnitude")} AS label FROM last_deliveries WHERE magnitude BETWEEN -3 AND 10)
SELECT bin.net, bin.label AS magnitude, count(*) FILTER (event.label = bin.label) AS events, count(*) AS at_least,
    log10(exp(1)) / (avg(event.label - bin.label) + 0.05) AS b_value
FROM (SELECT DISTINCT * FROM labelled) bin
JOIN labelled event ON event.net IS NOT DISTINCT FROM bin.net AND event.label >= bin.label
GROUP BY bin.net, bin.label
"""

AFTERSHOCK_COUNTS = f"""
WITH {LAST_DELIVERIES_CTE},
events AS (SELECT * FROM last_deliveries WHERE {ON_GLOBE} AND time_ms <> 0 AND magnitude BETWEEN -3 AND 10),
strong AS (SELECT * FROM events WHERE magnitude >= 5),
following AS (
    SELECT s.id, e.magnitude AS smaller, e.time_ms - s.time_ms AS delay_ms
    FROM strong s JOIN events e ON e.time_ms > s.time_ms AND e.time_ms <= s.time_ms + 7 * 86400000
    WHERE e.magnitude < s.magnitude AND {metres("s", "e")} <= 50000
)
SELECT id, magnitude, count(smaller) AS aftershocks, count(*) FILTER (delay_ms <= 86400000) AS first_day,
    max(smaller) AS largest_aftershock
FROM strong LEFT JOIN following USING (id) GROUP BY id, magnitude
"""

SWARM_CLUSTERS = f"""
WITH RECURSIVE {HISTORY_CTE}, placed AS (
    SELECT delivery_id, {to_hundredths("latitude")} AS y, {to_hundredths("longitude")} AS x, event_date AS day
    FROM history WHERE {ON_GLOBE} AND time_ms <> 0
), nodes AS (SELECT y, x, day, min(delivery_id) AS node FROM placed GROUP BY ALL),
links AS (
    SELECT a.node AS one, b.node AS other FROM nodes a JOIN nodes b ON b.y BETWEEN a.y - 1 AND a.y + 1
    WHERE abs(a.x - b.x) <= 1 AND abs(a.day - b.day) <= 1
), reached(node, other) AS (
    SELECT node, node FROM nodes UNION SELECT node, links.other FROM reached JOIN links ON one = reached.other
), swarms AS (SELECT node, min(other) AS swarm_id FROM reached GROUP BY node)
SELECT delivery_id, swarm_id, count(*) OVER swarm AS swarm_size, min(day) OVER swarm AS first_day,
    max(day) OVER swarm AS last_day
FROM placed JOIN nodes USING (y, x, day) JOIN swarms USING (node) WINDOW swarm AS (PARTITION BY swarm_id)
"""

ACTIVITY_SPIKE_DAYS = f"""
WITH {GOLD_CTE}, days AS (
    SELECT CAST(floor(latitude) AS INT) AS lat_floor, CAST(floor(longitude) AS INT) AS lon_floor,
        CAST(quake_time AS DATE) AS quake_day, count(DISTINCT (id, quake_time)) AS events
    FROM gold WHERE id IS NOT NULL AND quake_time IS NOT NULL AND {ON_GLOBE} GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT CAST(coalesce(sum(events), 0) AS BIGINT) FROM days p
        WHERE p.lat_floor = d.lat_floor AND p.lon_floor = d.lon_floor AND d.quake_day - p.quake_day BETWEEN 1 AND 7
    ) AS prior_events
    FROM days d
)
SELECT * FROM compared WHERE events >= 5 AND 7 * events > 3 * prior_events
"""

DECLUSTERED_EVENTS = f"""
WITH RECURSIVE {LAST_DELIVERIES_CTE}, events AS (
    SELECT id, latitude, longitude, time_ms, magnitude, 1000 * pow(10, 0.1238 * magnitude + 0.983) AS reach_m,
        86400000 * pow(10, if(magnitude < 6.5, 0.5409 * magnitude - 0.547, 0.032 * magnitude + 2.7389)) AS reach_ms
    FROM last_deliveries WHERE {ON_GLOBE} AND time_ms <> 0 AND magnitude BETWEEN -3 AND 10
), parents AS (
    SELECT e.id, p.id AS parent_id FROM events e JOIN events p ON p.time_ms < e.time_ms AND p.magnitude > e.magnitude
    WHERE e.time_ms - p.time_ms <= p.reach_ms AND {metres("p", "e")} <= p.reach_m
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY p.magnitude DESC, p.time_ms, p.id) = 1
), families(id, mainshock_id) AS (
    SELECT id, id FROM events ANTI JOIN parents USING (id)
    UNION ALL SELECT p.id, f.mainshock_id FROM families f JOIN parents p ON p.parent_id = f.id
)
SELECT id, magnitude, parent_id IS NULL AS is_mainshock, parent_id, mainshock_id
FROM events JOIN families USING (id) LEFT JOIN parents USING (id)
"""
