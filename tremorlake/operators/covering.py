"""Find the top-ranked space-time window covering each point, without a quadratic join in dense areas.

Points are grouped into bounding boxes, and each box keeps the windows that intersect it as candidates. A window that
fully covers a box prunes all lower-ranked candidates, as in Warnock's (1969) area subdivision. A box that still has too
many candidates is split, and its children inherit only those candidates. Windows are therefore pruned once per box
rather than once per point, and each point is only checked against the candidates of its leaf box.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
)

from tremorlake.functions.geo import EARTH_RADIUS_M, arc_to_chord
from tremorlake.functions.times import DAY, to_microseconds
from tremorlake.operators.keyed import broadcast_if_small, join_null_safe, union_all
from tremorlake.scratch import materialize, materialize_with_metrics

_TILE_METRES = 100_000
_TILE_WIDTHS = {"t": to_microseconds(1_000 * DAY), **dict.fromkeys("xyz", _TILE_METRES)}
_TILE_STRIDE = int(8 * EARTH_RADIUS_M / _TILE_METRES)

# A box is split either in time or along each of x, y and z. The low bits of a box id hold its index within its parent.
_TIME_PARTS, _SPACE_PARTS, _PART_BITS = 16, 4, 6

_WINDOW_COLUMNS = (*"xyzt", "until", "chord", "precedence")


def with_min_covering_precedence(
    points: DataFrame, windows: DataFrame, leaf_size: int
) -> DataFrame:
    """Add to each point the minimum ``precedence`` of the windows that cover it, or null if none do.

    Both inputs come from ``to_space_time_coordinates``. A window covers the points within its ``metres`` whose time is
    in ``(t, until]``. ``precedence`` must be unique across windows. A box is split until it has at most ``leaf_size``
    windows or at most ``leaf_size**2`` point-window pairs.
    """
    tile = _tile_id(floor(col(name) / width) for name, width in _TILE_WIDTHS.items())
    box_points = points.withColumn("box", shiftleft(tile, _PART_BITS))
    parent_windows = _explode_overlapping_tiles(
        windows.withColumn("chord", arc_to_chord(col("metres")))
    )
    bounds = [
        agg(name).alias(f"{side}_{name}")
        for name in "xyzt"
        for side, agg in (("low", F.min), ("high", F.max))
    ]
    results = []
    while True:
        boxes, _ = _materialize_lookup(
            box_points.groupBy("box").agg(count("*").alias("size"), *bounds)
        )
        candidates = materialize(_find_candidate_windows(parent_windows, boxes))
        splits, num_splits = _materialize_lookup(
            _find_boxes_to_split(candidates, boxes, leaf_size)
        )
        results.append(
            _answer(
                box_points.join(splits, "box", "left_anti"),
                candidates.join(splits, "box", "left_anti"),
            )
        )
        if not num_splits:
            return union_all(results)
        parent_windows = candidates.join(splits, "box").select(
            *_WINDOW_COLUMNS, "parent"
        )
        box_points = materialize(
            box_points.join(splits, "box").select(
                *points.columns, _child_box_index().alias("box")
            )
        )


def _materialize_lookup(per_box: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a narrow per-box lookup table and return it, with a broadcast hint if small, and its row count."""
    materialized, metrics = materialize_with_metrics(per_box, {"boxes": count("*")})
    return broadcast_if_small(materialized, metrics["boxes"]), metrics["boxes"]


def _tile_id(indices: Iterable[Column]) -> Column:
    return reduce(lambda acc, index: acc * _TILE_STRIDE + index, indices)


def _explode_overlapping_tiles(windows: DataFrame) -> DataFrame:
    # Pad by one metre so that rounding error can't drop a tile.
    radius = col("chord") + 1
    bounds = {"t": (col("t"), col("until"))} | {
        name: (col(name) - radius, col(name) + radius) for name in "xyz"
    }
    for name, width in _TILE_WIDTHS.items():
        first, last = (floor(bound / width) for bound in bounds[name])
        windows = windows.withColumn(f"tile_{name}", explode(sequence(first, last)))
    return windows.select(
        *_WINDOW_COLUMNS,
        _tile_id(col(f"tile_{name}") for name in _TILE_WIDTHS).alias("parent"),
    )


def _find_candidate_windows(parent_windows: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return each box's unpruned intersecting windows, with the fractions of its space and time that each misses."""
    start, end, chord, box_start, box_end = map(
        col, ("t", "until", "chord", "low_t", "high_t")
    )
    axis_offsets = [
        (col(f"low_{name}") - col(name), col(name) - col(f"high_{name}"))
        for name in "xyz"
    ]
    min_dist = _euclidean_norm(greatest(*offsets, lit(0.0)) for offsets in axis_offsets)
    max_dist = _euclidean_norm(least(*offsets) for offsets in axis_offsets)
    uncovered_time = greatest(start + 1 - box_start, lit(0)) + greatest(
        box_end - end, lit(0)
    )

    pairs = parent_windows.join(
        boxes.withColumn("parent", shiftright("box", _PART_BITS)), "parent"
    )
    fully_covering = pairs.filter(
        (start < box_start) & (box_end <= end) & (max_dist <= chord)
    )
    cutoffs, _ = _materialize_lookup(
        fully_covering.groupBy("box").agg(F.min("precedence").alias("to_beat"))
    )
    intersecting = pairs.filter(
        (start < box_end) & (box_start <= end) & (min_dist <= chord)
    ).join(cutoffs, "box", "left")
    return intersecting.filter(
        isnull("to_beat") | (col("precedence") <= col("to_beat"))
    ).select(
        "box",
        *_WINDOW_COLUMNS,
        greatest(try_divide(max_dist - chord, max_dist - min_dist), lit(0.0))
        .cast("float")
        .alias("missed_space"),
        (uncovered_time / (box_end - box_start + 1)).cast("float").alias("missed_time"),
    )


def _find_boxes_to_split(
    candidates: DataFrame, boxes: DataFrame, leaf_size: int
) -> DataFrame:
    """Return the boxes to split, each with a new ``parent`` id for its children.

    A box is split in time or in space, whichever its candidates leave more uncovered. At most one candidate covers the
    box fully, so the box has a non-zero extent in the chosen dimension.
    """
    split_by_time = F.sum("missed_time") > F.sum("missed_space")
    box_stats = candidates.groupBy("box").agg(
        count("*").alias("windows"), split_by_time.alias("cut_in_time")
    )
    over_leaf_size = box_stats.filter(col("windows") > leaf_size).join(boxes, "box")
    to_split = over_leaf_size.filter(col("windows") > leaf_size**2 / col("size"))
    return to_split.drop("windows", "size").withColumn(
        "parent", monotonically_increasing_id()
    )


def _child_box_index() -> Column:
    """Return a point's child box id after an even split. The bounds fall in different children, ensuring progress."""

    def bin_index(name: str, num_bins: int) -> Column:
        low = col(f"low_{name}")
        high = col(f"high_{name}")
        return least(
            floor(try_divide(col(name) - low, high - low) * num_bins), lit(num_bins - 1)
        )

    x, y, z = (bin_index(name, _SPACE_PARTS) for name in "xyz")
    child = when(col("cut_in_time"), bin_index("t", _TIME_PARTS)).otherwise(
        (x * _SPACE_PARTS + y) * _SPACE_PARTS + z
    )
    return shiftleft("parent", _PART_BITS) + child


def _answer(box_points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add to each point the minimum ``precedence`` among its box's candidate windows that cover it."""

    def covers_point(window: Column) -> Column:
        in_time_range = (window["t"] < col("t")) & (col("t") <= window["until"])
        return in_time_range & (
            _euclidean_norm(col(name) - window[name] for name in "xyz")
            <= window["chord"]
        )

    box_windows = candidates.groupBy("box").agg(
        collect_list(struct(*_WINDOW_COLUMNS)).alias("windows")
    )
    min_precedence = array_min(F.filter("windows", covers_point)["precedence"])
    return (
        join_null_safe(box_points, box_windows, ["box"], "left")
        .withColumn("precedence", min_precedence)
        .drop("box", "windows")
    )


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    """Compute the L2 norm. Shared by boxes and points, so box distances bound point distances even after rounding."""
    return sqrt(reduce(add, (offset * offset for offset in offsets)))
