"""Nearest-neighbour weather fallback for events that have no weather record of their own."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, isnull, least, lit, struct, when

from tremorlake.functions.events import event_time, has_valid_time_and_position
from tremorlake.functions.geo import has_valid_coordinates
from tremorlake.functions.times import parse_record_time
from tremorlake.operators.enrich import (
    filter_enrichable,
    has_all_measures,
    skip_enriched,
)
from tremorlake.operators.history import current_versions
from tremorlake.operators.keyed import least_per_key, union_all
from tremorlake.operators.proximity import (
    SearchRange,
    to_space_time_coordinates,
    search_nearby,
)
from tremorlake.schemas import MEASURES, POSITION_COLUMNS
from tremorlake.scratch import materialize
from tremorlake.together import map_concurrently

FALLBACK_METRES = 50_000
FALLBACK_WINDOW = timedelta(hours=3)

_RECORDS_PER_BOX = 256


def nearest_weather_fallback(
    events: DataFrame,
    records: DataFrame,
    max_metres: int = FALLBACK_METRES,
    time_window: timedelta = FALLBACK_WINDOW,
    leaf_size: int = _RECORDS_PER_BOX,
) -> DataFrame:
    """Return the nearest complete record within range for each unenriched delivery, or nulls if there is none.

    Candidates are ranked by distance in whole metres, then by time difference, then by enrichment key.
    """
    unenriched = skip_enriched(
        filter_enrichable(events.filter(has_valid_time_and_position())), records
    )
    parsed_records = records.select(
        "enrichment_key",
        *POSITION_COLUMNS,
        *MEASURES,
        parse_record_time(col("quake_time")).alias("time"),
    )
    valid_records = parsed_records.filter(
        has_valid_coordinates() & has_all_measures() & col("time").isNotNull()
    )
    deduplicated = least_per_key(
        valid_records, [*POSITION_COLUMNS, "time"], "enrichment_key"
    )
    search_inputs = [
        to_space_time_coordinates(unenriched, event_time(), "delivery_id"),
        to_space_time_coordinates(
            deduplicated, col("time"), "enrichment_key", *MEASURES
        ),
    ]
    probes, points = map_concurrently(events.sparkSession, materialize, search_inputs)

    search_range = SearchRange(max_metres + 0.5, time_window, time_window)
    pairs = search_nearby(
        probes,
        points,
        search_range,
        partial(_prune_dominated_boxes, reach=search_range),
        leaf_size,
    ).pairs
    candidates = pairs.select(
        "probe.delivery_id",
        "point.enrichment_key",
        _round_metres("metres").alias("distance_m"),
        *[f"point.{name}" for name in MEASURES],
        _time_gap("point").alias("gap"),
    ).filter(col("distance_m") <= max_metres)
    placeholders = probes.select("delivery_id")
    sort_key = struct(col("distance_m").isNull(), "distance_m", "gap", "enrichment_key")
    return least_per_key(
        union_all([candidates, placeholders]), ["delivery_id"], sort_key
    ).drop("gap")


def events_with_best_weather(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per event whose current version has a valid time and position, with the best available weather.

    ``weather_source`` is "own" for a complete record with the event's key, "nearby" for a fallback, otherwise "none".
    """
    event_columns = (*POSITION_COLUMNS, "magnitude", "location")
    latest = current_versions(
        events.select("id", "delivery_id", "updated_ms", "time_ms", *event_columns)
    )
    current_events = materialize(
        filter_enrichable(latest.filter(has_valid_time_and_position()))
    )
    complete_records = records.filter(has_all_measures())

    exact_matches = current_events.select("delivery_id", "enrichment_key").join(
        complete_records, "enrichment_key"
    )
    fallback_matches = nearest_weather_fallback(current_events, complete_records)
    weather = union_all(
        [
            exact_matches.select(
                "delivery_id",
                "enrichment_key",
                *MEASURES,
                lit("own").alias("weather_source"),
            ),
            fallback_matches.withColumn(
                "weather_source",
                when(isnull("enrichment_key"), "none").otherwise("nearby"),
            ),
        ]
    )
    enriched = (
        current_events.drop("enrichment_key")
        .join(weather, "delivery_id")
        .withColumn("event_time", event_time())
    )
    return enriched.select(
        "id",
        "event_time",
        *event_columns,
        "weather_source",
        "enrichment_key",
        "distance_m",
        *MEASURES,
    )


def _round_metres(distance_col: str) -> Column:
    return floor(col(distance_col) + 0.5)


def _time_gap(point_col: str) -> Column:
    return F.abs(col(f"{point_col}.t") - col("probe.t"))


def _prune_dominated_boxes(boxes: DataFrame, reach: SearchRange) -> DataFrame:
    """Drop boxes whose lower bound on (distance, time gap) exceeds the probe's tightest upper bound across all boxes."""

    def build_bound(distance_col: str, gap: Column) -> Column:
        return when(
            gap.isNotNull(),
            struct(_round_metres(distance_col).alias("metres"), gap.alias("gap")),
        )

    probe_time = col("probe.t")
    lower_bound = build_bound(
        "near", greatest(col("low.t") - probe_time, probe_time - col("high.t"), lit(0))
    )
    # A box is guaranteed to have a record at each end of its time span, no further away than its far distance.
    guaranteed_gap = least(
        *[
            when(reach.includes_time_of(endpoint), _time_gap(endpoint))
            for endpoint in ("low", "high")
        ]
    )
    with_upper_bound = boxes.withColumn(
        "bound",
        F.min(build_bound("far", guaranteed_gap)).over(
            Window.partitionBy("probe.delivery_id")
        ),
    )
    is_equidistant = _round_metres("near") == _round_metres("far")
    split_dimension = when(
        is_equidistant & (col("low.t") < col("high.t")), "time"
    ).otherwise("space")
    return with_upper_bound.filter(
        col("bound").isNull() | (lower_bound <= col("bound"))
    ).withColumn("doubt", split_dimension)
