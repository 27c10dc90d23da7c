"""Grid aggregation and sampling for dashboard maps with too many events to plot individually."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    xxhash64,
)

from tremorlake.functions.geo import to_hundredths, has_valid_coordinates, grid_index
from tremorlake.functions.times import TimeRange
from tremorlake.operators.dashboard import event_geomap, filter_by_time_range
from tremorlake.operators.keyed import top_n_per_key
from tremorlake.schemas import EVENT_KEY_COLUMNS

GRID_SIZES_HUNDREDTHS = (1000, 100, 10)
SAMPLE_AREA_DEGREES = 10
MARKERS_PER_AREA = 50


def grid_levels(
    gold: DataFrame,
    time_range: TimeRange | None = None,
    grid_sizes: Sequence[int] = GRID_SIZES_HUNDREDTHS,
) -> DataFrame:
    """Aggregate row count, distinct event count, maximum magnitude and latest time per grid cell at each grid size."""
    by_marker = (
        filter_by_time_range(gold, time_range)
        .filter(has_valid_coordinates())
        .groupBy(*EVENT_KEY_COLUMNS, "latitude", "longitude")
    )
    events = by_marker.agg(
        count("*").alias("rows"), F.max("magnitude").alias("magnitude")
    )
    quantized = events.withColumns(
        {name: to_hundredths(name) for name in ("latitude", "longitude")}
    )
    size = col("size")
    by_grid_cell = quantized.withColumn("size", explode(lit(list(grid_sizes)))).groupBy(
        size,
        grid_index("latitude", size).alias("y"),
        grid_index("longitude", size).alias("x"),
    )
    return by_grid_cell.agg(
        F.sum("rows").alias("row_count"),
        count_distinct(*EVENT_KEY_COLUMNS).alias("event_count"),
        F.max("magnitude").alias("max_magnitude"),
        F.max("quake_time").alias("last_time"),
    )


def stratified_sample(
    gold: DataFrame,
    time_range: TimeRange | None = None,
    max_per_area: int = MARKERS_PER_AREA,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``max_per_area`` distinct markers from each ten-degree area, each with its sampling ``weight``.

    Markers are selected by a seeded hash of their values, so the sample doesn't depend on partitioning or row order.
    """
    distinct_markers = (
        event_geomap(gold, time_range).filter(has_valid_coordinates()).distinct()
    )
    area_keys = {
        "y": grid_index("latitude", SAMPLE_AREA_DEGREES),
        "x": grid_index("longitude", SAMPLE_AREA_DEGREES),
    }
    markers = distinct_markers.withColumns(area_keys)
    sampled = top_n_per_key(
        markers,
        list(area_keys),
        [xxhash64(lit(seed), *distinct_markers.columns), *distinct_markers.columns],
        max_per_area,
    )
    # Safe to broadcast: there are at most 19 x 37 areas.
    area_counts = broadcast(
        markers.groupBy(*area_keys).agg(count("*").alias("area_markers"))
    )
    weight = col("area_markers") / least("area_markers", lit(max_per_area))
    return (
        sampled.drop("rank")
        .join(area_counts, list(area_keys))
        .withColumn("weight", weight)
    )
