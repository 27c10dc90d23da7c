"""Enrich each event with the nearest hourly weather reading."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import and_
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from tremorlake.functions.binding import evaluate_once, let
from tremorlake.functions.events import (
    enrichment_key,
    event_date,
    event_time,
    has_position,
    has_time,
    is_older_than_yesterday,
    split_enrichment_key,
)
from tremorlake.functions.hourly import (
    MATCH_TOLERANCE,
    measures_at,
    nearest_reading,
    series_length,
)
from tremorlake.functions.times import (
    DAY,
    HOUR,
    TimeRange,
    format_record_time,
    midnight,
    parse_record_time,
    time_bucket,
    utc_date,
)
from tremorlake.operators.keyed import (
    broadcast_if_small,
    greatest_per_key,
    join_null_safe,
    join_skewed_lookup,
    least_per_key,
    union_all,
    with_salt,
)
from tremorlake.schemas import MEASURES, POSITION_COLUMNS, WEATHER_RECORD_SCHEMA

FORECAST, ARCHIVE = "forecast", "archive"
FORECAST_PAST_DAYS = 1

# The event columns required for a weather lookup.
LOOKUP_COLUMNS = ("enrichment_key", "latitude", "longitude", "time_ms")
REQUEST_KEY = ("source", "latitude", "longitude", "start_date")

# Delivery outcomes in evaluation order. Already enriched keys are skipped between the two groups of checks.
UNUSABLE_OUTCOMES = ("malformed", "invalid")
LOOKUP_OUTCOMES = ("lookup_failed", "no_match", "incomplete", "enriched")


class WeatherService(Protocol):
    def respond(self, requests: DataFrame) -> DataFrame:
        """Return the available weather responses for the output of ``distinct_requests``. Extra responses are allowed.

        The result is read twice, and ``response_id`` must be unique among the responses to a request.
        """


def filter_latest_arrivals(lines: DataFrame, today: date) -> DataFrame:
    """Return the lines that arrived today, falling back to yesterday's only if there are none."""
    arrived_at = col("arrived_at")
    recent_lines = lines.filter(
        (arrived_at >= midnight(today - DAY)) & (arrived_at < midnight(today + DAY))
    )
    return recent_lines.filter(
        arrived_at >= recent_lines.select(time_bucket(F.max(arrived_at), DAY)).scalar()
    )


def filter_enrichable(events: DataFrame) -> DataFrame:
    """Keep events that have a position and a time, and add their ``enrichment_key``."""
    return events.filter(has_position() & has_time()).withColumn(
        "enrichment_key", enrichment_key()
    )


def skip_enriched(
    events: DataFrame, enriched_keys: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Drop events whose ``enrichment_key`` already has a stored record. The anti join is salted to handle hot keys."""
    join_key = "enrichment_key"
    return join_skewed_lookup(
        events,
        enriched_keys.select(join_key),
        join_key,
        "delivery_id",
        "left_anti",
        row_count,
    )


def route_requests(events: DataFrame, today: date) -> DataFrame:
    """Route events from yesterday onwards to the forecast source, and older events to the archive for their date."""
    routed = events.withColumn(
        "source", when(is_older_than_yesterday(lit(today)), ARCHIVE).otherwise(FORECAST)
    )
    return routed.withColumn("start_date", when(col("source") == ARCHIVE, event_date()))


def distinct_requests(routed: DataFrame) -> DataFrame:
    """Deduplicate requests, adding their parameters and the number of distinct enrichment keys (``event_keys``)."""
    return (
        routed.groupBy(*REQUEST_KEY)
        .agg(count_distinct("enrichment_key").alias("event_keys"))
        .select(
            *REQUEST_KEY,
            col("start_date").alias("end_date"),
            when(col("source") == FORECAST, FORECAST_PAST_DAYS).alias("past_days"),
            lit(",".join(MEASURES)).alias("hourly"),
            "event_keys",
        )
    )


def with_request_key(responses: DataFrame) -> DataFrame:
    """Normalize the ``REQUEST_KEY`` of responses from known sources. Forecasts match any date, so theirs is null."""
    known_responses = responses.filter(col("source").isin(FORECAST, ARCHIVE))
    return known_responses.withColumn(
        "start_date", when(col("source") == ARCHIVE, col("start_date"))
    )


def with_response_ids(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``response_id`` of each request's latest successful response, or null. Hourly data is not read."""
    successful = (
        with_request_key(responses)
        .filter(col("http_status") == 200)
        .select(*REQUEST_KEY, "response_id")
    )
    latest = successful.groupBy(*REQUEST_KEY).agg(
        F.max("response_id").alias("response_id")
    )
    return join_null_safe(requests, latest, REQUEST_KEY, "left")


def lookup_weather(
    routed: DataFrame,
    service: WeatherService,
    time: Column,
    spread_by: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add the ``response_id`` for each row's request and that response's reading nearest to ``time``.

    Responses are selected using a narrow projection. Their hourly series are then read once, and matched once per
    request and hour. If ``row_count`` is small, the requests are broadcast and no series is shuffled. Matches are
    joined back on a salted key, so a hot request never ends up in a single task. The input is read twice, so it
    should be materialized or cheap to compute.
    """
    salted = with_salt(routed, spread_by).withColumn("hour", time_bucket(time, HOUR))
    responses = service.respond(distinct_requests(salted))
    request_hours = salted.groupBy(*REQUEST_KEY, "hour").agg(
        collect_set("share").alias("share")
    )
    resolved_requests = broadcast_if_small(
        with_response_ids(request_hours, responses).dropna(subset="response_id"),
        row_count,
    )

    response_key = [*REQUEST_KEY, "response_id"]
    series = join_null_safe(
        with_request_key(responses).select(*response_key, "hourly"),
        resolved_requests,
        response_key,
    )
    matches = match_nearest_hour(series, col("hour")).withColumn(
        "share", explode("share")
    )
    joined = join_null_safe(
        salted,
        broadcast_if_small(matches, row_count),
        [*REQUEST_KEY, "hour", "share"],
        "left",
    )
    return joined.fillna(False, ["aligned"]).drop("hour", "share")


def match_nearest_hour(
    series: DataFrame, time: Column, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Replace ``hourly`` with the index, time, time offset and measures of the reading nearest to ``time``'s hour.

    ``aligned`` is true if such a reading exists and its index is within bounds for all three measure arrays. The
    reading is selected regardless of its values, with no fallback to the next nearest.
    """
    hourly = col("hourly")

    def build_match_struct(nearest: Column) -> Column:
        position = nearest["position"]
        is_aligned = position.isNotNull() & (
            position < least(*[series_length(hourly, name) for name in MEASURES])
        )
        fields = {
            name: nearest[name]
            for name in ("position", "reading_time", "distance_seconds")
        }
        fields |= {**measures_at(hourly, position), "aligned": is_aligned}
        return struct(*[value.alias(name) for name, value in fields.items()])

    match = evaluate_once(
        let(nearest_reading(hourly, time, tolerance), build_match_struct)
    )
    return (
        series.withColumn("match", match).select("*", "match.*").drop("hourly", "match")
    )


def match_weather(
    events: DataFrame,
    service: WeatherService,
    today: date,
    row_count: int | None = None,
) -> DataFrame:
    """Route keyed events, query the service once per distinct request, and match each event to its reading."""
    return lookup_weather(
        route_requests(events, today), service, event_time(), "delivery_id", row_count
    )


def has_all_measures() -> Column:
    return reduce(and_, (col(name).isNotNull() for name in MEASURES))


def filter_aligned(matches: DataFrame) -> DataFrame:
    """Keep matches with a reading whose index is within bounds for all three measure arrays."""
    return matches.filter("aligned")


def build_weather_record(matches: DataFrame) -> DataFrame:
    """Build weather records using the event's time and unrounded position rather than the reading's."""
    with_quake_time = matches.withColumn("quake_time", format_record_time(event_time()))
    return with_quake_time.select("delivery_id", *WEATHER_RECORD_SCHEMA.names)


def filter_complete(records: DataFrame) -> DataFrame:
    """Keep records with a non-null position, time and measures. Zero is not treated as missing."""
    return records.filter(
        has_position() & col("quake_time").isNotNull() & has_all_measures()
    )


def weather_records(
    matches: DataFrame, keep: Literal["first", "last"] = "last"
) -> DataFrame:
    """Return one record per enrichment key, from the first or last delivery with a complete reading."""
    deduplicate = {"first": least_per_key, "last": greatest_per_key}[keep]
    records = filter_complete(build_weather_record(filter_aligned(matches)))
    return deduplicate(records, ["enrichment_key"], "delivery_id").select(
        *WEATHER_RECORD_SCHEMA.names
    )


def prepare_enrichment_input(events: DataFrame) -> DataFrame:
    """Select the enrichment columns. Valid deliveries get a key; the others get their ``line`` and an ``outcome``."""
    is_valid = has_position() & has_time()
    is_malformed = col("malformed") if "malformed" in events.columns else lit(False)
    columns = {
        "enrichment_key": when(is_valid, enrichment_key()),
        "outcome": when(is_malformed, "malformed").when(~is_valid, "invalid"),
        "line": (
            when(~is_valid, col("line"))
            if "line" in events.columns
            else lit(None).cast("string")
        ),
    }
    return events.withColumns(columns).select(
        "delivery_id", *LOOKUP_COLUMNS, "outcome", "line"
    )


def with_outcomes(matches: DataFrame) -> DataFrame:
    """Select the columns needed to build records, and add the first applicable of the ``LOOKUP_OUTCOMES``."""
    outcome = (
        when(col("response_id").isNull(), "lookup_failed")
        .when(~col("aligned"), "no_match")
        .when(~has_all_measures(), "incomplete")
        .otherwise("enriched")
    )
    return matches.select(
        "delivery_id", *LOOKUP_COLUMNS, "aligned", *MEASURES, outcome.alias("outcome")
    )


def enrichment_summary(outcomes: Sequence[str]) -> dict[str, Column]:
    """Return aggregate expressions that count deliveries per outcome, including redeliveries of the same event."""
    return {name: count_if(col("outcome") == name) for name in outcomes}


def refresh_from_archive(
    records: DataFrame, service: WeatherService, time_range: TimeRange | None = None
) -> DataFrame:
    """Return all records, updating the measures and setting ``refreshed`` where the archive has a complete reading.

    ``changed`` is true if any measure differs from its stored value. If ``time_range`` is given, only the records
    within it are looked up.
    """
    record_time = col("record_time")
    is_refreshed = col("refreshed")
    columns = {
        "stored": struct(*MEASURES),
        "record_time": parse_record_time(col("quake_time")),
    }
    prepared = records.withColumns(columns).drop(*MEASURES)
    should_refresh = (
        has_position()
        & record_time.isNotNull()
        & (time_range.contains(record_time) if time_range else lit(True))
    )
    routed = prepared.filter(should_refresh).withColumns(
        {"source": lit(ARCHIVE), "start_date": utc_date(record_time)}
    )
    matches = union_all(
        [
            lookup_weather(routed, service, record_time, "enrichment_key"),
            prepared.filter(~should_refresh),
        ]
    )
    measures = {
        name: when(is_refreshed, col(name)).otherwise(col("stored")[name])
        for name in MEASURES
    }
    updated = matches.withColumn("refreshed", has_all_measures()).withColumns(measures)
    return updated.select(
        *records.columns,
        is_refreshed,
        (struct(*MEASURES) != col("stored")).alias("changed"),
    )


def parse_weather_records(records: DataFrame) -> DataFrame:
    """Parse record timestamps and flag as ``sound`` the complete records whose time matches their key to the second."""
    parsed = records.withColumns(
        {
            **split_enrichment_key(col("enrichment_key")),
            "weather_time": parse_record_time(col("quake_time")),
        }
    )
    time_matches_key = unix_seconds("key_time") == unix_seconds("weather_time")
    return parsed.select(
        "enrichment_key",
        "event_id",
        "key_time",
        "weather_time",
        utc_date("weather_time").alias("weather_date"),
        *POSITION_COLUMNS,
        *MEASURES,
        coalesce(
            time_matches_key & has_position() & has_all_measures(), lit(False)
        ).alias("sound"),
    )
