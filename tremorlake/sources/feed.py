"""Read the event feed in time slices that are requested in parallel."""

from dataclasses import dataclass, field
from datetime import timedelta
from math import ceil
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
)

from tremorlake.functions.events import event_date, event_time
from tremorlake.functions.times import (
    DAY,
    TimeRange,
    format_request_time,
    parse_record_time,
    utc_date,
)
from tremorlake.operators.ingest import FAILED, explode_features
from tremorlake.scratch import materialize
from tremorlake.sources.http import HttpClient

REQUEST_PARAMETERS = ("format", "starttime", "endtime")


class FeedError(Exception):
    """Raised when a request fails, which would leave a gap in the time range."""


class EventFeed(Protocol):
    def respond(self, requests_df: DataFrame) -> DataFrame:
        """Return the requests with ``http_status`` and ``body`` added: one row each, or one per page if paginated.

        A response contains the features from ``starttime`` to ``endtime``, inclusive.
        """


@dataclass(frozen=True)
class HttpFeed:
    """Client for the GeoJSON event service at ``url``."""

    url: str
    client: HttpClient = field(default_factory=HttpClient)

    def respond(self, requests_df: DataFrame) -> DataFrame:
        query_params = create_map(
            *[expr for name in REQUEST_PARAMETERS for expr in (lit(name), col(name))]
        )
        return self.client.fetch(
            requests_df.withColumns({"url": lit(self.url), "parameters": query_params})
        )


@dataclass(frozen=True)
class RecordedFeed:
    """Replays stored ``(time_ms, line)`` features, one per page, to avoid aggregating a whole slice into one row."""

    features: DataFrame

    def respond(self, requests_df: DataFrame) -> DataFrame:
        start = parse_record_time(col("starttime"))
        end = parse_record_time(col("endtime"))
        request_days_df = requests_df.withColumn(
            "day", explode(sequence(utc_date(start), utc_date(end)))
        )
        features_df = self.features.select("time_ms", "line", event_date().alias("day"))
        pages_df = (
            request_days_df.join(features_df, "day")
            .filter(event_time().between(start, end))
            .select(*requests_df.columns, "line")
        )
        empty_pages_df = requests_df.withColumn("line", lit(""))
        body = concat(lit('{"features":['), "line", lit("]}"))
        return (
            pages_df.union(empty_pages_df)
            .withColumns({"http_status": lit(200), "body": body})
            .drop("line")
        )


def build_request_parameters(start: Column, end: Column) -> list[Column]:
    """Build the query parameter columns that request the features between ``start`` and ``end``."""
    values = lit("geojson"), format_request_time(start), format_request_time(end)
    return [
        value.alias(name)
        for value, name in zip(values, REQUEST_PARAMETERS, strict=True)
    ]


def is_at_slice_end() -> Column:
    """Check whether a feature falls exactly on its request's ``endtime``, where the next slice also returns it."""
    return col("time_ms").eqNullSafe(unix_millis(parse_record_time(col("endtime"))))


def feed_requests(
    spark: SparkSession, time_range: TimeRange, slice_width: timedelta = DAY
) -> DataFrame:
    """Build one request per slice of the range, truncated to whole seconds. ``is_last`` flags the final slice."""
    start, end = (
        int(bound.replace(microsecond=0).timestamp())
        for bound in (time_range.start, time_range.end)
    )
    width_seconds = int(slice_width.total_seconds())
    num_slices = max(ceil((end - start) / width_seconds), 1)
    index = col("id")
    bounds = (
        timestamp_seconds(least(start + i * width_seconds, lit(end)))
        for i in (index, index + 1)
    )
    slice_columns = index.alias("slice"), (index == num_slices - 1).alias("is_last")
    return spark.range(num_slices).select(
        *slice_columns, *build_request_parameters(*bounds)
    )


def build_gap_requests(gaps_df: DataFrame, slice_width: timedelta = DAY) -> DataFrame:
    """Build one request per slice of each half-open interval ``[gap_start, gap_end)``."""
    width_seconds = int(slice_width.total_seconds())
    start = col("slice")
    end = unix_seconds("gap_end")
    slices_df = gaps_df.withColumn(
        "slice",
        explode(sequence(unix_seconds("gap_start"), end - 1, lit(width_seconds))),
    )
    bounds = map(timestamp_seconds, (start, least(start + width_seconds, end)))
    return slices_df.select(
        start, lit(False).alias("is_last"), *build_request_parameters(*bounds)
    )


def read_event_feed(
    spark: SparkSession,
    feed: EventFeed,
    time_range: TimeRange,
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Return each feature in the range once, in the ``explode_features`` schema, with the request that fetched it.

    Adjacent slices both return a feature on their shared boundary; it is deduplicated in favour of the later slice.
    """
    return read_slices(feed, feed_requests(spark, time_range, slice_width))


def read_slices(feed: EventFeed, requests_df: DataFrame) -> DataFrame:
    """Fetch the features for ``feed_requests`` or ``build_gap_requests`` output. Raise if any request fails."""
    features_df = materialize(
        explode_features(feed.respond(requests_df), keep_empty=True)
    )
    if failure := features_df.filter(col("status_code") == FAILED).first():
        raise FeedError(
            f"no usable answer for {failure.starttime} to {failure.endtime} (HTTP status {failure.http_status})"
        )
    in_next_slice = ~col("is_last") & is_at_slice_end()
    return features_df.filter(col("position").isNotNull() & ~in_next_slice).drop(
        "is_last", "status_code", "http_status"
    )
