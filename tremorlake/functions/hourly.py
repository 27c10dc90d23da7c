"""Expressions for the hourly weather series: four parallel arrays, any of which may be truncated, empty or null."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    get,
    least,
    lit,
    nullif,
    struct,
    substring_index,
    transform,
    when,
)

from tremorlake.functions.binding import let
from tremorlake.functions.times import (
    HOUR,
    format_request_time,
    hour_distance,
    parse_reading_time,
    time_bucket,
)
from tremorlake.schemas import HOURLY_SCHEMA, MEASURES

MATCH_TOLERANCE = timedelta(hours=999)


def series_length(hourly: Column, name: str) -> Column:
    """Return the length of the named array, treating null as empty."""
    return coalesce(array_size(hourly[name]), lit(0))


def parse_reading_times(time_strings: Column) -> Column:
    """Parse an array of time strings into timestamps. Invalid entries become null."""
    return transform(time_strings, parse_reading_time)


def zip_hourly(hourly: Column) -> Column:
    """Zip the time strings and measures into an array of structs, padding shorter arrays with nulls."""
    arrays = [
        coalesce(hourly[field.name], array().cast(field.dataType)).alias(field.name)
        for field in HOURLY_SCHEMA
    ]
    return arrays_zip(*arrays)


def measures_at(hourly: Column, position: Column) -> dict[str, Column]:
    return {name: get(hourly[name], position) for name in MEASURES}


def nearest_reading(
    hourly: Column, event_time: Column, tolerance: timedelta = MATCH_TOLERANCE
) -> Column:
    """Return ``(distance_seconds, position, reading_time)`` for the reading nearest the start of the event's hour.

    The distance must be strictly less than ``tolerance``, and ties go to the lowest position. Measure values are
    ignored. The exact hour is usually present and is found by string match; the full series is parsed only as a
    fallback.
    """
    time_strings = hourly["time"]
    event_hour = time_bucket(event_time, HOUR)

    def build_candidate(reading_time: Column, position: Column) -> Column:
        distance = hour_distance(event_time, reading_time)
        candidate = struct(
            distance.alias("distance_seconds"),
            position.alias("position"),
            reading_time.alias("reading_time"),
        )
        return when(distance < tolerance.total_seconds(), candidate)

    def find_exact_position(hour_string: Column) -> Column:
        variants = (hour_string, substring_index(hour_string, ":", 2))
        return (
            least(
                *[
                    nullif(array_position(time_strings, variant), lit(0))
                    for variant in variants
                ]
            ).cast("int")
            - 1
        )

    def select_nearest(exact_position: Column) -> Column:
        fallback = array_min(
            transform(parse_reading_times(time_strings), build_candidate)
        )
        return when(
            exact_position.isNotNull(), build_candidate(event_hour, exact_position)
        ).otherwise(fallback)

    return when(
        time_strings.isNotNull(),
        let(let(format_request_time(event_hour), find_exact_position), select_nearest),
    )
