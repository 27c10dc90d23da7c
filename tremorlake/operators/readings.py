"""Flatten, validate and analyze the hourly readings in weather API responses."""

from datetime import timedelta
from functools import reduce
from http import HTTPStatus
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    some,
    sqrt,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from tremorlake.functions.binding import evaluate_once, let
from tremorlake.functions.events import event_time, has_position
from tremorlake.functions.hourly import parse_reading_times, series_length, zip_hourly
from tremorlake.functions.times import (
    HOUR,
    format_request_time,
    to_microseconds,
    parse_reading_time,
    time_bucket,
    utc_date,
)
from tremorlake.operators.enrich import (
    ARCHIVE,
    FORECAST,
    REQUEST_KEY,
    with_request_key,
    has_all_measures,
)
from tremorlake.operators.keyed import greatest_per_key, join_null_safe
from tremorlake.schemas import HOURLY_SCHEMA, MEASURES, POSITION_COLUMNS

LOOKBACK_WINDOW = timedelta(hours=6)

_READING_KEY = (*POSITION_COLUMNS, "reading_time")


def flatten_hourly_readings(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode successful responses into one row per hourly reading, with a ``complete`` flag."""
    exploded_reading = posexplode(zip_hourly(col("hourly"))).alias(
        "position", "reading"
    )
    time_text = col("reading.time")
    readings = responses.filter(col("http_status") == 200).select("*", exploded_reading)
    return readings.select(
        "response_id",
        "position",
        "source",
        *POSITION_COLUMNS,
        time_text.alias("time_text"),
        parse_reading_time(time_text).alias("reading_time"),
        *[col("reading")[name].alias(name) for name in MEASURES],
        *extra_columns,
    ).withColumn("complete", col("reading_time").isNotNull() & has_all_measures())


def _deduplicate_valid_readings(readings: DataFrame) -> DataFrame:
    """Drop readings without a valid time and add a ``precedence`` column for deduplication.

    Callers keep the row with the highest ``precedence`` for each location and time.
    """
    valid = readings.withColumn(
        "reading_time", evaluate_once(col("reading_time"))
    ).dropna(subset="reading_time")
    return valid.withColumn(
        "precedence", struct("response_id", (-col("position")).alias("earliness"))
    )


def response_health(responses: DataFrame) -> DataFrame:
    """Count responses and readings by source, fetch date and first failed quality check.

    Most responses on a given day have the same time array, so they are pre-aggregated by it before parsing timestamps.
    """
    hourly = col("hourly")
    status = col("http_status")
    lengths = [series_length(hourly, name) for name in HOURLY_SCHEMA.names]
    response_error = (
        when(status.isNull(), "timeout")
        .when(status != 200, "http_error")
        .when(lengths[0] == 0, "empty")
        .when(least(*lengths) != greatest(*lengths), "ragged")
    )
    partial_counts = responses.groupBy(
        "source",
        utc_date("fetched_at").alias("fetch_date"),
        response_error.alias("broken"),
        hourly["time"].alias("times"),
        reduce(or_, (exists(hourly[name], isnull) for name in MEASURES)).alias(
            "has_nulls"
        ),
    ).agg(count("*").alias("responses"), F.sum(lengths[0]).alias("readings"))

    null_error = when(col("has_nulls"), "null_values")
    condition = coalesce(
        "broken", _detect_timing_error(col("times")), null_error, lit("sound")
    )
    by_condition = partial_counts.groupBy(
        "source", "fetch_date", condition.alias("condition")
    )
    return by_condition.agg(
        F.sum("responses").alias("responses"), F.sum("readings").alias("readings")
    )


def _detect_timing_error(time_strings: Column) -> Column:
    """Return ``bad_times`` for unparseable timestamps, ``irregular`` for non-hourly spacing, and null otherwise.

    In a regular series, subtracting each reading's index in hours from its time gives the same start time.
    """

    def classify_error(start_times: Column) -> Column:
        is_irregular = array_min(start_times) != array_max(start_times)
        return when(exists(start_times, isnull), "bad_times").when(
            is_irregular, "irregular"
        )

    return let(
        transform(
            parse_reading_times(time_strings),
            lambda time, i: unix_seconds(time) - i * HOUR.seconds,
        ),
        classify_error,
    )


def retry_backlog(responses: DataFrame) -> DataFrame:
    """Return requests that never succeeded, with their attempt history and whether the last failure is retryable."""
    status = col("http_status")
    last_status = col("last_status")
    by_request = with_request_key(responses).groupBy(*REQUEST_KEY)
    history = by_request.agg(
        count("*").alias("attempts"),
        F.min("fetched_at").alias("first_attempt"),
        F.max("fetched_at").alias("last_attempt"),
        max_by(status, "response_id").alias("last_status"),
        count_if(status == 200).alias("answers"),
    )
    is_transient = (
        last_status.isNull()
        | (last_status == HTTPStatus.TOO_MANY_REQUESTS.value)
        | (last_status >= 500)
    )
    return (
        history.filter(col("answers") == 0)
        .drop("answers")
        .withColumn("worth_retrying", is_transient)
    )


def forecast_archive_error(responses: DataFrame) -> DataFrame:
    """Compute forecast error per measure and day against archive readings for the same location and time."""
    source, error = col("source"), col("error")
    successful = responses.filter(
        (col("http_status") == 200) & source.isin(FORECAST, ARCHIVE) & has_position()
    )
    # Few locations have responses from both sources, so filter to those before exploding the arrays.
    locations = successful.groupBy(*POSITION_COLUMNS).agg(
        *[some(source == name).alias(name) for name in (FORECAST, ARCHIVE)]
    )
    comparable = join_null_safe(
        successful,
        locations.filter(col(FORECAST) & col(ARCHIVE)),
        POSITION_COLUMNS,
        "left_semi",
    )

    def latest_reading(source_name: str) -> Column:
        return max_by(
            struct(*MEASURES), when(source == source_name, col("precedence"))
        ).alias(source_name)

    pairs = (
        _deduplicate_valid_readings(flatten_hourly_readings(comparable))
        .groupBy(*_READING_KEY)
        .agg(latest_reading(FORECAST), latest_reading(ARCHIVE))
    )
    differences = [
        (col(FORECAST)[name] - col(ARCHIVE)[name]).alias(name) for name in MEASURES
    ]
    return (
        pairs.select(utc_date("reading_time").alias("reading_date"), *differences)
        .unpivot("reading_date", list(MEASURES), "measure", "error")
        .filter(error.isNotNull())
        .groupBy("measure", "reading_date")
        .agg(
            count("*").alias("pairs"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def weather_before_quake(
    events: DataFrame, responses: DataFrame, lookback: timedelta = LOOKBACK_WINDOW
) -> DataFrame:
    """Aggregate the readings at each delivery's exact position over the ``lookback`` window ending at the event time.

    The range join uses time buckets of that length, so each delivery joins only its own bucket and the previous one.
    """
    time, start, end, temperature = map(
        col, ("reading_time", "start", "end", "temperature_2m")
    )
    periods = events.filter(has_position() & col("time_ms").isNotNull()).select(
        "delivery_id",
        *POSITION_COLUMNS,
        timestamp_micros(unix_micros(event_time()) - to_microseconds(lookback)).alias(
            "start"
        ),
        event_time().alias("end"),
    )
    bucketed_periods = periods.withColumn(
        "block",
        explode(array(time_bucket(start, lookback), time_bucket(end, lookback))),
    )
    readings = _get_readings_for_periods(periods, responses).withColumn(
        "block", time_bucket(time, lookback)
    )
    joined = bucketed_periods.join(readings, [*POSITION_COLUMNS, "block"]).filter(
        (time > start) & (time <= end)
    )
    measured_at = when(temperature.isNotNull(), time)
    return joined.groupBy("delivery_id").agg(
        count("*").alias("readings"),
        avg(temperature).alias("avg_temperature"),
        min_by(temperature, measured_at).alias("first_temperature"),
        max_by(temperature, measured_at).alias("last_temperature"),
        F.min("relative_humidity_2m").alias("min_humidity"),
        F.max("wind_speed_10m").alias("max_wind"),
    )


def _get_readings_for_periods(periods: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one reading per location and time, within the overall time range of that location's periods.

    ISO 8601 strings sort chronologically, so out-of-range readings are filtered out before parsing or shuffling.
    """
    time_bounds = periods.groupBy(*POSITION_COLUMNS).agg(
        substring_index(format_request_time(F.min("start")), ":", 2).alias(
            "first_text"
        ),
        format_request_time(F.max("end")).alias("last_text"),
    )
    readings = flatten_hourly_readings(
        join_null_safe(responses, time_bounds, POSITION_COLUMNS),
        "first_text",
        "last_text",
    )
    in_range = _deduplicate_valid_readings(
        readings.filter(col("time_text").between(col("first_text"), col("last_text")))
    )
    return greatest_per_key(
        in_range.select(*_READING_KEY, "precedence", *MEASURES),
        _READING_KEY,
        "precedence",
    )
