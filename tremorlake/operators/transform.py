"""Clean events and weather records, and join them by grid cell and day."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from tremorlake.functions.events import event_time, has_position
from tremorlake.functions.geo import snap_coordinate
from tremorlake.functions.times import (
    epoch_ms_to_second,
    parse_record_time,
    time_bucket,
    utc_date,
)
from tremorlake.operators.keyed import (
    greatest_per_key,
    join_salted,
    least_per_key,
    union_all,
    semi_join_null_safe,
)
from tremorlake.operators.running import (
    running_max,
    running_min,
    with_running_aggregates,
)
from tremorlake.schemas import EVENT_KEY_COLUMNS, MEASURES, PROCESSED_SCHEMA
from tremorlake.scratch import materialize

CELL_DAY_KEYS = ("quake_date", "latitude", "longitude")
QUAKE_COLUMNS = (
    "id",
    "latitude",
    "longitude",
    "quake_time",
    "quake_date",
    "magnitude",
    "location",
)
WEATHER_COLUMNS = (
    "weather_latitude",
    "weather_longitude",
    "weather_time",
    "weather_date",
    *MEASURES,
)

PAIRS_PER_TASK = 2_000_000

_TIMELINE_BLOCK = timedelta(minutes=5)


def filter_located_events(events: DataFrame) -> DataFrame:
    """Keep events with a coordinate array and a time. Unlike enrichment, this accepts short arrays and a time of 0."""
    return events.filter(col("has_coordinates") & col("time_ms").isNotNull())


def standardized_event_columns() -> dict[str, Column]:
    """Return expressions for an event's grid cell, its timestamp in whole seconds, and that timestamp's UTC date."""
    quake_time = epoch_ms_to_second(col("time_ms"))
    return {
        "latitude": snap_coordinate("latitude"),
        "longitude": snap_coordinate("longitude"),
        "quake_time": quake_time,
        "quake_date": utc_date(quake_time),
    }


def standardize_events(events: DataFrame) -> DataFrame:
    """Filter to events with coordinates and a time, and apply ``standardized_event_columns``."""
    return filter_located_events(events).withColumns(standardized_event_columns())


def filter_valid_weather_keys(records: DataFrame) -> DataFrame:
    return records.filter(col("quake_time").isNotNull() & has_position())


def standardize_weather(records: DataFrame) -> DataFrame:
    """Snap weather records to their grid cell. ``weather_time`` is the time of the event a record was created for."""
    weather_time = parse_record_time(col("quake_time"))
    columns = {
        "weather_latitude": snap_coordinate("latitude"),
        "weather_longitude": snap_coordinate("longitude"),
        "weather_time": weather_time,
        "weather_date": utc_date(weather_time),
    }
    return (
        filter_valid_weather_keys(records)
        .withColumns(columns)
        .drop("quake_time", "latitude", "longitude")
    )


def prepare_quakes_for_join(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Standardize events that have a position, and select the columns the joins need plus ``extra_columns``."""
    return standardize_events(events.filter(has_position())).select(
        "delivery_id", "time_ms", *QUAKE_COLUMNS, *extra_columns
    )


def prepare_weather_for_join(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Standardize weather records that have a valid time, and add the join keys under the event column names."""
    weather = standardize_weather(records).filter(col("weather_time").isNotNull())
    join_keys = dict(
        zip(
            CELL_DAY_KEYS,
            map(col, ("weather_date", "weather_latitude", "weather_longitude")),
            strict=True,
        )
    )
    return weather.withColumns(join_keys).select(
        "enrichment_key", *CELL_DAY_KEYS, *WEATHER_COLUMNS, *extra_columns
    )


def compute_join_fanout(
    quakes: DataFrame, weather: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Count ``deliveries``, ``records`` and their product ``joined_rows`` per matching cell-day, without joining."""
    combined = union_all(
        [
            quakes.withColumn("is_quake", lit(True)),
            weather.withColumn("is_quake", lit(False)),
        ]
    )
    key_counts = combined.groupBy(*CELL_DAY_KEYS).agg(
        count_if("is_quake").alias("deliveries"),
        count_if(~col("is_quake")).alias("records"),
        *extra_aggregates,
    )
    return key_counts.withColumn(
        "joined_rows", col("deliveries") * col("records")
    ).filter(col("joined_rows") > 0)


def join_cell_day(
    quakes: DataFrame, weather: DataFrame, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Join deliveries to weather records on grid cell and day. A key with m deliveries and n records yields m * n rows.

    Skewed keys with more than ``pairs_per_task`` pairs are salted. Detecting them means both inputs are scanned twice.
    """
    num_salts = least(ceil(col("joined_rows") / pairs_per_task), col("deliveries"))
    skewed_keys = (
        compute_join_fanout(quakes, weather)
        .withColumn("parts", num_salts)
        .filter(col("parts") > 1)
    )
    return join_salted(
        quakes, weather, CELL_DAY_KEYS, skewed_keys, spread_by="delivery_id"
    )


def join_one_per_event(
    quakes: DataFrame, weather: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each event to the weather record nearest in time within its cell-day, giving one row per event id and time.

    Each event uses its latest delivery that has matching weather. To avoid a many-to-many join, events and records are
    unioned into one timeline per cell-day, and each event picks the closer of the previous and next record. Ties are
    broken by the smallest ``enrichment_key``.
    """
    latest_quakes = greatest_per_key(
        semi_join_null_safe(quakes, weather, CELL_DAY_KEYS),
        EVENT_KEY_COLUMNS,
        "delivery_id",
    )
    unique_records = least_per_key(
        weather, [*CELL_DAY_KEYS, "weather_time"], "enrichment_key"
    )
    quake_struct = struct(
        *[name for name in QUAKE_COLUMNS if name not in CELL_DAY_KEYS], *extra_columns
    )
    record_struct = struct(
        col("weather_time").alias("time"), "enrichment_key", *WEATHER_COLUMNS
    )
    timeline = union_all(
        [
            latest_quakes.select(
                *CELL_DAY_KEYS, event_time().alias("time"), quake_struct.alias("quake")
            ),
            unique_records.select(
                *CELL_DAY_KEYS,
                col("weather_time").alias("time"),
                record_struct.alias("record"),
            ),
        ]
    )
    with_neighbours = with_running_aggregates(
        materialize(timeline.withColumn("block", time_bucket("time", _TIMELINE_BLOCK))),
        CELL_DAY_KEYS,
        ["time", "record"],
        before=running_max(col("record")),
        after=running_min(col("record"), ahead=True),
    )

    def build_sort_key(column_name: str) -> Column:
        candidate = col(column_name)
        time_gap = F.abs(unix_micros(candidate["time"]) - unix_micros("time"))
        sort_key = struct(
            time_gap.alias("gap"),
            candidate["enrichment_key"].alias("key"),
            candidate.alias("record"),
        )
        return when(candidate.isNotNull(), sort_key)

    nearest_record = least(build_sort_key("before"), build_sort_key("after"))["record"]
    events = with_neighbours.filter(col("quake").isNotNull()).withColumn(
        "record", nearest_record
    )
    return events.select(*CELL_DAY_KEYS, "quake.*", "record.*").drop("time")


def cast_to_processed_schema(joined: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select and cast the ``PROCESSED_SCHEMA`` columns in schema order, followed by any ``extra_columns``."""
    return joined.select(
        *[
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in PROCESSED_SCHEMA
        ],
        *extra_columns,
    )
