"""Classify events as mainshocks or aftershocks using the space-time windows of Gardner and Knopoff (1974)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, struct, when

from tremorlake.functions.events import (
    event_time,
    has_plausible_magnitude,
    has_valid_time_and_position,
)
from tremorlake.functions.times import DAY, to_microseconds
from tremorlake.operators.components import aggregate_components
from tremorlake.operators.covering import with_min_covering_precedence
from tremorlake.operators.history import last_deliveries
from tremorlake.operators.keyed import join_null_safe
from tremorlake.operators.proximity import to_space_time_coordinates
from tremorlake.scratch import materialize

# (slope, intercept) of log10(window size) against magnitude: kilometres, days below the breakpoint, days at or above it.
_KILOMETRES = (0.1238, 0.983)
_DAYS_BELOW = (0.5409, -0.547)
_DAYS_FROM = (0.032, 2.7389)
_MAGNITUDE_BREAKPOINT = 6.5

EVENTS_PER_BOX = 64


def decluster(events: DataFrame, events_per_box: int = EVENTS_PER_BOX) -> DataFrame:
    """Return each valid event with its ``parent_id``, ``is_mainshock`` flag and ``mainshock_id`` (its root ancestor).

    An event covers the smaller, later events within its windows. The parent is the strongest covering event, with ties
    broken by earliest time and then lowest id. Swarms are searched by bounding box to avoid an all-pairs comparison.
    """
    latest = last_deliveries(events, "latitude", "longitude", "time_ms", "magnitude")
    valid_events = latest.filter(
        has_valid_time_and_position() & has_plausible_magnitude()
    )
    points = materialize(
        to_space_time_coordinates(valid_events, event_time(), "id", "magnitude")
    )

    # Only the strongest event whose windows contain a point needs checking: if it isn't stronger, there is no parent.
    with_precedence = with_min_covering_precedence(
        points, _build_windows(points), events_per_box
    )
    parent_id = when(
        -col("precedence.weakness") > col("magnitude"), col("precedence.id")
    )
    return _with_mainshocks(
        materialize(
            with_precedence.select("id", "magnitude", parent_id.alias("parent_id"))
        )
    )


def _build_windows(points: DataFrame) -> DataFrame:
    """Build one window per distinct position, time and magnitude. Among duplicates, only the lowest id can be a parent."""
    magnitude = col("magnitude")
    deduplicated = materialize(
        points.groupBy(*"txyz", "magnitude").agg(F.min("id").alias("id"))
    )
    return deduplicated.select(
        *"xyzt",
        _window_metres(magnitude).alias("metres"),
        (col("t") + floor(_window_duration(magnitude))).alias("until"),
        struct((-magnitude).alias("weakness"), "t", "id").alias("precedence"),
    )


def _with_mainshocks(events: DataFrame) -> DataFrame:
    """Resolve each event's mainshock. The graph contains only parents; leaf events inherit their parent's mainshock."""
    is_mainshock = col("parent_id").isNull()
    parent_ids = events.select(col("parent_id").alias("node")).distinct()
    nodes = materialize(
        events.select(col("id").alias("node"), "parent_id").join(
            parent_ids, "node", "left_semi"
        )
    )
    edges = nodes.filter(~is_mainshock).select(
        col("node").alias("source"), col("parent_id").alias("target")
    )
    roots = aggregate_components(
        nodes, edges, F.max(when(is_mainshock, col("node"))).alias("root")
    )
    with_roots = join_null_safe(
        events,
        materialize(roots.withColumnRenamed("node", "parent_id")),
        ["parent_id"],
        "left",
    )
    mainshock_id = coalesce("root", "id").alias("mainshock_id")
    return with_roots.select(
        "id", "magnitude", is_mainshock.alias("is_mainshock"), "parent_id", mainshock_id
    )


def _window_size(
    coefficients: tuple[float, float], magnitude: Column | float
) -> Column | float:
    return 10.0 ** (coefficients[0] * magnitude + coefficients[1])


def _window_metres(magnitude: Column) -> Column:
    return 1_000 * _window_size(_KILOMETRES, magnitude)


def _window_duration(magnitude: Column) -> Column:
    days = when(
        magnitude < _MAGNITUDE_BREAKPOINT, _window_size(_DAYS_BELOW, magnitude)
    ).otherwise(_window_size(_DAYS_FROM, magnitude))
    return days * to_microseconds(DAY)
