"""Detect bursts by sessionizing the events in each grid cell with a one-hour inactivity gap.

Two events in the same clock hour always belong to the same session. Each cell is therefore pre-aggregated to one span
per hour before sorting, which limits it to 24 rows per day regardless of event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    unix_seconds,
)

from tremorlake.functions.events import event_date, event_time, has_position, has_time
from tremorlake.functions.geo import snap_coordinate
from tremorlake.functions.times import HOUR, time_bucket, utc_date
from tremorlake.operators.keyed import join_null_safe

CELL_KEY = ("latitude", "longitude")
SESSION_GAP = HOUR
BURST_MIN_EVENTS = 3


def get_cell_observations(events: DataFrame) -> DataFrame:
    """Return the grid cell and event time of every delivery that has an id, a position and a time."""
    valid = events.filter(col("id").isNotNull() & has_position() & has_time())
    cell_columns = [snap_coordinate(name).alias(name) for name in CELL_KEY]
    return valid.select(
        *cell_columns,
        "id",
        event_time().alias("time"),
        event_date().alias("day"),
        "magnitude"
    )


def hourly_spans(observations: DataFrame) -> DataFrame:
    by_hour = observations.groupBy(
        *CELL_KEY, time_bucket("time", SESSION_GAP).alias("hour")
    )
    return by_hour.agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    ).drop("hour")


def assign_session_ids(spans: DataFrame) -> DataFrame:
    """Add a per-cell session id (``run``) that increments after a gap over ``SESSION_GAP``. Spans may overlap."""
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("first_time", "last_time")
    previous_end = F.max("last_time").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens",
        previous_end.isNull() | (col("first_time") > previous_end + SESSION_GAP),
    )
    return flagged.withColumn("run", count_if("opens").over(cell_window)).drop("opens")


def get_session_bounds(sessionized_spans: DataFrame) -> DataFrame:
    sessions = sessionized_spans.groupBy(*CELL_KEY, "run")
    return sessions.agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    ).drop("run")


def summarize_sessions(bounds: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each session with its distinct event count, maximum magnitude and ``last_day``."""
    first_hour, last_hour = (
        unix_seconds(time_bucket(name, SESSION_GAP))
        for name in ("first_time", "last_time")
    )
    session_hours = bounds.withColumn(
        "hour", explode(sequence(first_hour, last_hour, lit(SESSION_GAP.seconds)))
    )
    bucketed = observations.withColumn(
        "hour", unix_seconds(time_bucket("time", SESSION_GAP))
    )
    sessions = join_null_safe(bucketed, session_hours, [*CELL_KEY, "hour"]).groupBy(
        *CELL_KEY, "first_time", "last_time"
    )
    summaries = sessions.agg(
        count_distinct("id").alias("events"), F.max("magnitude").alias("max_magnitude")
    )
    return summaries.withColumn("last_day", utc_date("last_time"))


def merge_session_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial and superseded summaries into one row per session. Sessions only grow, so min and max suffice."""
    max_columns = [
        F.max(name).alias(name) for name in ("last_time", "events", "max_magnitude")
    ]
    sessions = assign_session_ids(summaries).groupBy(*CELL_KEY, "run")
    return sessions.agg(F.min("first_time").alias("first_time"), *max_columns).drop(
        "run"
    )


def filter_bursts(sessions: DataFrame) -> DataFrame:
    return sessions.filter(col("events") >= BURST_MIN_EVENTS)
