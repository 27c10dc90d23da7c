"""Exact spatiotemporal range search that avoids all-pairs joins in dense areas.

Points are grouped into bounding boxes, and each probe (query point) is compared with the bounds of nearby boxes. A box
is pruned or accepted whole where possible. Otherwise a small box is scanned point by point, and a large one is split
along the unresolved axis. Each probe is therefore compared with a few boxes per pass, and with at most ``leaf_size``
points from each.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import chain
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tremorlake.functions.geo import EARTH_RADIUS_M, chord_to_arc, to_cartesian
from tremorlake.functions.times import to_microseconds
from tremorlake.operators.keyed import join_null_safe, join_salted, union_all
from tremorlake.scratch import materialize

Axes = Mapping[str, Sequence[str]]

SPACE_AND_TIME: Axes = {"space": ("x", "y", "z"), "time": ("t",)}

_TILE_WIDTH_IN_REACHES = 4
_PAIRS_PER_TASK = 100_000
# Split a one-column axis 16 ways, or x, y and z 4 ways each, since a surface occupies about 16 of those 64 boxes.
_PARTS_PER_COLUMN = {1: 16, 3: 4}


@dataclass(frozen=True)
class SearchRange:
    """The search radius and time window around a probe. All bounds are inclusive."""

    metres: float
    before: timedelta
    after: timedelta

    def earliest(self) -> Column:
        return col("probe.t") - to_microseconds(self.before)

    def latest(self) -> Column:
        return col("probe.t") + to_microseconds(self.after)

    def includes_time_of(self, struct_name: str) -> Column:
        return col(f"{struct_name}.t").between(self.earliest(), self.latest())


@dataclass(frozen=True)
class ProximityResult:
    """Matches as ``pairs`` (``probe``, ``point``, ``metres``) and whole ``boxes`` (``probe``, ``size``, ``low``, ``high``)."""

    pairs: DataFrame
    boxes: DataFrame


def to_space_time_coordinates(
    rows: DataFrame, time: Column, *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns``, Cartesian ``x``, ``y`` and ``z`` in metres, and ``t`` in microseconds."""
    coordinates = {**to_cartesian(EARTH_RADIUS_M), "t": unix_micros(time)}
    return rows.withColumns(coordinates).select(*passthrough_columns, *coordinates)


def search_nearby(
    probes: DataFrame,
    points: DataFrame,
    reach: SearchRange,
    classify_boxes: Callable[[DataFrame], DataFrame],
    leaf_size: int,
    axes: Axes = SPACE_AND_TIME,
) -> ProximityResult:
    """Find every point in range of each probe, returning it once, either as a pair or as part of a box.

    ``probes`` and ``points`` must both come from ``to_space_time_coordinates``.

    ``classify_boxes`` receives one row per ``probe`` and box, with the box's ``size``, its ``low`` and ``high`` bounds
    for each column of ``axes``, and the minimum and maximum distance, ``near`` and ``far``. It prunes irrelevant
    boxes and sets ``doubt`` to the axis to split on, or to null to accept the whole box.
    """
    box_points = points.select(
        struct("*").alias("point"), _point_tile_id(reach).alias("box")
    )
    box_points = box_points.withColumn("parent", col("box"))
    frontier = _explode_overlapping_tiles(probes, reach)
    is_unresolved = col("doubt").isNotNull()
    should_split = (
        is_unresolved
        & (col("size") > leaf_size)
        & _select_by_split_axis(axes, _has_extent)
    )
    pairs, accepted_boxes = [], []
    while True:
        classified = classify_boxes(
            _find_boxes_in_range(frontier, box_points, reach, [*chain(*axes.values())])
        )
        classified = materialize(
            classified.select(
                "probe",
                "box",
                "size",
                "low",
                "high",
                "doubt",
                should_split.alias("split"),
            )
        )
        accepted_boxes.append(
            classified.filter(~is_unresolved).select("probe", "size", "low", "high")
        )
        pairs.append(
            _join_leaf_points(
                classified.filter(is_unresolved & ~col("split")), box_points
            )
        )

        boxes_to_split = classified.filter("split").withColumn(
            "parent", concat_ws("/", "box", "doubt")
        )
        if boxes_to_split.isEmpty():
            break
        frontier = boxes_to_split.select("probe", "parent")
        box_points = materialize(_split_boxes(boxes_to_split, box_points, axes))

    distance = _euclidean_norm(
        col(f"point.{name}") - col(f"probe.{name}") for name in "xyz"
    )
    in_range = (col("metres") <= reach.metres) & reach.includes_time_of("point")
    return ProximityResult(
        union_all(pairs).withColumn("metres", distance).filter(in_range),
        union_all(accepted_boxes),
    )


def _find_boxes_in_range(
    frontier: DataFrame,
    members: DataFrame,
    reach: SearchRange,
    axis_columns: Sequence[str],
) -> DataFrame:
    """Join each probe to the boxes under its ``parent`` whose bounds intersect its search range."""

    def aggregate_bound(agg_func: Callable[[str], Column]) -> Column:
        return struct(*[agg_func(f"point.{name}").alias(name) for name in axis_columns])

    boxes = members.groupBy("parent", "box").agg(
        count("*").alias("size"),
        aggregate_bound(F.min).alias("low"),
        aggregate_bound(F.max).alias("high"),
    )
    candidates = join_null_safe(frontier, boxes, ["parent"]).withColumns(
        _box_distances()
    )
    overlaps_time_window = (col("high.t") >= reach.earliest()) & (
        col("low.t") <= reach.latest()
    )
    return candidates.filter(overlaps_time_window & (col("near") <= reach.metres))


def _join_leaf_points(opened: DataFrame, members: DataFrame) -> DataFrame:
    """Join each probe to the points in its leaf boxes. Boxes scanned by many probes are salted to avoid skew."""
    salt_counts = opened.groupBy("box").agg(
        ceil(F.sum("size") / _PAIRS_PER_TASK).alias("parts")
    )
    pairs = join_salted(
        opened.select("probe", "box"),
        members,
        ["box"],
        salt_counts.filter(col("parts") > 1),
        "probe",
    )
    return pairs.select("probe", "point")


def _split_boxes(
    boxes_to_split: DataFrame, members: DataFrame, axes: Axes
) -> DataFrame:
    """Reassign the points of ``boxes_to_split`` to child boxes, once per axis that is unresolved for any probe."""
    splits = boxes_to_split.select("box", "parent", "doubt", "low", "high").distinct()
    child_box_id = concat_ws(
        "/", "parent", _select_by_split_axis(axes, _child_box_index)
    )
    return join_null_safe(members.drop("parent"), splits, ["box"]).select(
        "point", "parent", child_box_id.alias("box")
    )


def _tile_widths(reach: SearchRange) -> dict[str, float]:
    window_micros = max(to_microseconds(reach.before + reach.after), 1)
    return {
        **dict.fromkeys("xyz", reach.metres * _TILE_WIDTH_IN_REACHES),
        "t": window_micros,
    }


def _point_tile_id(reach: SearchRange) -> Column:
    return concat_ws(
        ":", *[floor(col(name) / width) for name, width in _tile_widths(reach).items()]
    )


def _explode_overlapping_tiles(probes: DataFrame, reach: SearchRange) -> DataFrame:
    bounds = {
        name: (col(f"probe.{name}") - reach.metres, col(f"probe.{name}") + reach.metres)
        for name in "xyz"
    }
    bounds["t"] = (reach.earliest(), reach.latest())
    probe_tiles = probes.select(struct("*").alias("probe"))
    for name, width in _tile_widths(reach).items():
        first_tile, last_tile = (floor(bound / width) for bound in bounds[name])
        probe_tiles = probe_tiles.withColumn(
            name, explode(sequence(first_tile, last_tile))
        )
    return probe_tiles.select("probe", concat_ws(":", *bounds).alias("parent"))


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    """Return the arc length for the chord with the given offsets.

    Boxes and points share this formula, so a box's distances bound those of its points despite floating-point rounding.
    """
    return chord_to_arc(sqrt(reduce(add, (offset * offset for offset in offsets))))


def _box_distances() -> dict[str, Column]:
    axis_offsets = [
        (col(f"low.{n}") - col(f"probe.{n}"), col(f"probe.{n}") - col(f"high.{n}"))
        for n in "xyz"
    ]
    return {
        "near": _euclidean_norm(
            greatest(*offsets, lit(0.0)) for offsets in axis_offsets
        ),
        "far": _euclidean_norm(least(*offsets) for offsets in axis_offsets),
    }


def _select_by_split_axis(
    axes: Axes, value: Callable[[Sequence[str]], Column]
) -> Column:
    return coalesce(
        *[when(col("doubt") == axis, value(names)) for axis, names in axes.items()]
    )


def _has_extent(names: Sequence[str]) -> Column:
    return array_max(
        array(*[col(f"high.{name}") > col(f"low.{name}") for name in names])
    )


def _child_box_index(names: Sequence[str]) -> Column:
    """Bin points evenly over the box's extent. Its bounds fall in different bins, so every split makes progress."""
    num_bins = _PARTS_PER_COLUMN[len(names)]

    def bin_index(name: str) -> Column:
        low = col(f"low.{name}")
        high = col(f"high.{name}")
        return least(
            floor(try_divide(col(f"point.{name}") - low, high - low) * num_bins),
            lit(num_bins - 1),
        )

    return concat_ws(":", *map(bin_index, names))
