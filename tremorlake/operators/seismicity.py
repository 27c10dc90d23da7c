"""Seismicity analysis: magnitude-frequency distributions, activity spikes, swarms and aftershocks."""

import math
from datetime import timedelta
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_date, when, zeroifnull

from tremorlake.functions.events import (
    event_date,
    event_time,
    has_event_key,
    has_plausible_magnitude,
    magnitude_label,
    has_valid_time_and_position,
)
from tremorlake.functions.geo import to_hundredths, has_valid_coordinates, grid_index
from tremorlake.functions.times import DAY, to_microseconds, utc_date
from tremorlake.operators.components import aggregate_components
from tremorlake.operators.history import last_deliveries
from tremorlake.operators.keyed import join_null_safe, union_all
from tremorlake.operators.proximity import (
    SPACE_AND_TIME,
    SearchRange,
    to_space_time_coordinates,
    search_nearby,
)
from tremorlake.schemas import EVENT_KEY_COLUMNS
from tremorlake.scratch import materialize

STRONG_MAGNITUDE = 5.0
AFTERSHOCK_RANGE = SearchRange(50_000, before=timedelta(0), after=timedelta(days=7))

SPIKE_MIN_EVENTS = 5
SPIKE_FACTOR = 3
SPIKE_PRIOR_DAYS = 7

_MAX_EVENTS_PER_BOX = 2048
_HALF_MAGNITUDE_BIN = 0.05

# The strides are large enough to encode every coordinate (in hundredths of a degree) and its neighbours uniquely.
_LATITUDE_STRIDE = 40_000
_DAY_STRIDE = _LATITUDE_STRIDE * 20_000


def magnitude_frequency(events: DataFrame) -> DataFrame:
    """Compute the event count, cumulative count and b-value per network and magnitude bin.

    The cumulative count and b-value cover the events at or above each bin. The b-value is the maximum-likelihood
    estimate of Aki (1965), with Utsu's correction for binned magnitudes.
    """
    magnitude_bin = col("magnitude")
    valid_events = last_deliveries(events, "net", "magnitude").filter(
        has_plausible_magnitude()
    )
    bin_counts = valid_events.groupBy(
        "net", magnitude_label(magnitude_bin).alias("magnitude")
    ).agg(F.count("*").alias("events"))
    # Window partitions are small: each network has at most 131 magnitude bins.
    cumulative_window = Window.partitionBy("net").orderBy(magnitude_bin.desc())
    cumulative_count = F.sum("events").over(cumulative_window)
    mean_excess = (
        F.sum(magnitude_bin * col("events")).over(cumulative_window)
        - magnitude_bin * cumulative_count
    ).cast("double") / cumulative_count
    return bin_counts.withColumns(
        {
            "at_least": cumulative_count,
            "b_value": math.log10(math.e) / (mean_excess + _HALF_MAGNITUDE_BIN),
        }
    )


def activity_spike_days(gold: DataFrame) -> DataFrame:
    """Return the days on which the event count in a one-degree grid cell spiked.

    A spike has at least ``SPIKE_MIN_EVENTS`` events and exceeds ``SPIKE_FACTOR`` times the prior week's daily mean.
    """
    cell_columns = {
        "lat_floor": grid_index("latitude", 1),
        "lon_floor": grid_index("longitude", 1),
    }
    events = (
        gold.filter(has_event_key() & has_valid_coordinates())
        .withColumns(cell_columns)
        .select(*cell_columns, *EVENT_KEY_COLUMNS)
        .distinct()
    )
    daily_counts = events.groupBy(
        *cell_columns, utc_date("quake_time").alias("quake_day")
    ).agg(F.count("*").alias("events"))
    prior_week_window = (
        Window.partitionBy(*cell_columns)
        .orderBy(unix_date("quake_day"))
        .rangeBetween(-SPIKE_PRIOR_DAYS, -1)
    )
    count = col("events")
    prior_count = col("prior_events")
    with_baseline = daily_counts.withColumn(
        "prior_events", zeroifnull(F.sum(count).over(prior_week_window))
    )
    return with_baseline.filter(
        (count >= SPIKE_MIN_EVENTS)
        & (count * SPIKE_PRIOR_DAYS > prior_count * SPIKE_FACTOR)
    )


def _encode_node_id(day, y, x):
    """Encode a day and a grid cell (in hundredths of a degree) as one integer. Accepts Columns or Python ints."""
    return day * _DAY_STRIDE + y * _LATITUDE_STRIDE + x


def swarm_clusters(events: DataFrame) -> DataFrame:
    """Assign each delivery to a swarm: a connected component of neighbouring cells on the same or adjacent days.

    The graph has one node per cell and day, regardless of its delivery count, and at most 13 outgoing edges per node.
    """
    node_id = _encode_node_id(
        unix_date(event_date()).cast("long"),
        to_hundredths("latitude"),
        to_hundredths("longitude"),
    )
    deliveries = events.filter(has_valid_time_and_position()).select(
        "delivery_id", event_date().alias("day"), node_id.alias("node")
    )
    nodes = materialize(
        deliveries.groupBy("node", "day").agg(
            F.min("delivery_id").alias("first"), F.count("*").alias("deliveries")
        )
    )
    offsets = [_encode_node_id(*delta) for delta in product((-1, 0, 1), repeat=3)]
    forward_neighbour = explode(
        array(*[col("node") + offset for offset in offsets if offset > 0])
    )
    candidate_edges = nodes.select(
        col("node").alias("source"), forward_neighbour.alias("target")
    )
    swarms = aggregate_components(
        nodes,
        candidate_edges.join(nodes, col("target") == col("node"), "left_semi"),
        F.min("first").alias("swarm_id"),
        F.sum("deliveries").alias("swarm_size"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return join_null_safe(deliveries.drop("day"), swarms, ["node"]).drop("node")


def aftershock_counts(
    events: DataFrame,
    min_mainshock_magnitude: float = STRONG_MAGNITUDE,
    reach: SearchRange = AFTERSHOCK_RANGE,
    leaf_size: int = _MAX_EVENTS_PER_BOX,
) -> DataFrame:
    """Return each mainshock's total aftershock count, first-day count and largest aftershock magnitude.

    An aftershock is a later, smaller event within ``reach``. In dense swarms, whole bounding boxes of events are
    counted at once, so the cost doesn't grow with the number of pairs.
    """
    latest = last_deliveries(events, "latitude", "longitude", "time_ms", "magnitude")
    valid_events = latest.filter(
        has_valid_time_and_position() & has_plausible_magnitude()
    )
    points = materialize(
        to_space_time_coordinates(valid_events, event_time(), "id", "magnitude")
    )
    mainshocks = points.filter(col("magnitude") >= min_mainshock_magnitude)
    axes = {**SPACE_AND_TIME, "magnitude": ("magnitude",)}
    nearby = search_nearby(
        mainshocks,
        points.drop("id"),
        reach,
        partial(_classify_boxes, reach=reach),
        leaf_size,
        axes,
    )

    def select_counts(
        df: DataFrame, struct_name: str, event_count: Column
    ) -> DataFrame:
        first_day_count = when(_is_within_first_day(struct_name), event_count).alias(
            "first_day"
        )
        max_magnitude = col(f"{struct_name}.magnitude").alias("largest")
        return df.select(
            "probe.id",
            "probe.magnitude",
            event_count.alias("aftershocks"),
            first_day_count,
            max_magnitude,
        )

    partial_counts = [
        select_counts(
            nearby.pairs.filter(
                _has_smaller_magnitude("point") & _occurs_after_probe("point")
            ),
            "point",
            lit(1).cast("long"),
        ),
        select_counts(nearby.boxes, "high", col("size")),
        mainshocks.select("id", "magnitude"),
    ]
    by_mainshock = union_all(partial_counts).groupBy("id", "magnitude")
    return by_mainshock.agg(
        zeroifnull(F.sum("aftershocks")).alias("aftershocks"),
        zeroifnull(F.sum("first_day")).alias("first_day"),
        F.max("largest").alias("largest_aftershock"),
    )


def _classify_boxes(boxes: DataFrame, reach: SearchRange) -> DataFrame:
    """Prune boxes with no later or no smaller events, and set ``doubt`` to the dimension that needs refining, if any.

    A box is counted in full if all its events are in range and smaller than the mainshock, and it lies entirely within
    either the first day or the rest of the period.
    """
    in_period = _occurs_after_probe("low") & (col("high.t") <= reach.latest())
    unresolved_dimension = (
        when(col("far") > reach.metres, "space")
        .when(~_has_smaller_magnitude("high"), "magnitude")
        .when(
            ~in_period | (_is_within_first_day("low") != _is_within_first_day("high")),
            "time",
        )
    )
    return boxes.filter(
        _has_smaller_magnitude("low") & _occurs_after_probe("high")
    ).withColumn("doubt", unresolved_dimension)


def _has_smaller_magnitude(struct_name: str) -> Column:
    return col(f"{struct_name}.magnitude") < col("probe.magnitude")


def _occurs_after_probe(struct_name: str) -> Column:
    return col(f"{struct_name}.t") > col("probe.t")


def _is_within_first_day(struct_name: str) -> Column:
    return col(f"{struct_name}.t") <= col("probe.t") + to_microseconds(DAY)
