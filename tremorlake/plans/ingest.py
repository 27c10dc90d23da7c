"""Ingest the event feed into the raw layer and parse the raw lines into a typed table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull

from tremorlake.functions.times import TimeRange, as_utc, parse_record_time
from tremorlake.lake import Lake
from tremorlake.operators.ingest import (
    FAILED,
    LANDED,
    NO_EVENTS,
    explode_features,
    classify_lines,
)
from tremorlake.scratch import materialize, materialize_with_metrics
from tremorlake.sources.feed import (
    EventFeed,
    feed_requests,
    build_gap_requests,
    read_slices,
)
from tremorlake.sources.folder import FileTable, collect_distinct_dates
from tremorlake.sources.landing import write_landing
from tremorlake.sources.request_log import missing_periods, request_log_table

log = logging.getLogger(__name__)

TYPED_COLUMNS = ("id", "longitude", "latitude", "event_time", "magnitude", "location")


@dataclass(frozen=True)
class FetchResult:
    """Features ready to land, as materialized ``(delivery_id, arrived_at, line)`` rows, plus fetch metrics.

    ``requests`` holds the request log entries when the features were fetched directly from the feed.
    """

    features: DataFrame
    feature_count: int
    empty_responses: int = 0
    failed_responses: int = 0
    requests: DataFrame | None = None


def extract_response_features(responses: DataFrame) -> FetchResult:
    """Extract the features from logged feed responses. Failed or malformed responses are skipped with a warning."""
    projected = responses.select(
        "fetch_id", col("fetched_at").alias("arrived_at"), "http_status", "body"
    )
    status_by_metric = {
        "feature_count": LANDED,
        "empty_responses": NO_EVENTS,
        "failed_responses": FAILED,
    }
    metric_exprs = {
        name: count_if(col("status_code") == status)
        for name, status in status_by_metric.items()
    }
    exploded, counts = materialize_with_metrics(
        explode_features(projected, keep_empty=True), metric_exprs
    )
    features = exploded.filter(col("status_code") == LANDED)
    result = FetchResult(
        features.withColumn("delivery_id", struct("fetch_id", "position")), **counts
    )
    if result.failed_responses:
        log.warning(
            "%d feed responses failed or were malformed and land nothing",
            result.failed_responses,
        )
    return result


def fetch_features_in_range(
    spark: SparkSession, feed: EventFeed, time_range: TimeRange, now: datetime
) -> FetchResult:
    """Fetch the features in a time range, using ``now`` as their arrival time. A failed request fails the run."""
    return _fetch_features(feed, feed_requests(spark, time_range), now)


def fetch_features_in_gaps(
    spark: SparkSession,
    feed: EventFeed,
    lake: Lake,
    time_range: TimeRange,
    now: datetime,
) -> FetchResult:
    """Like ``fetch_features_in_range``, but fetch only the gaps left by missed or failed runs."""
    gaps = missing_periods(spark, request_log_table(lake.feed_requests), time_range)
    return _fetch_features(feed, materialize(build_gap_requests(gaps)), now)


def _fetch_features(feed: EventFeed, requests: DataFrame, now: datetime) -> FetchResult:
    now = as_utc(now)
    feature_count = col("features")
    features = read_slices(feed, requests).withColumns(
        {"delivery_id": struct("slice", "position"), "arrived_at": lit(now)}
    )
    request_counts = requests.join(
        features.groupBy("slice").agg(count("*").alias("features")), "slice", "left"
    )
    log_entries = request_counts.select(
        parse_record_time(col("starttime")).alias("start_time"),
        parse_record_time(col("endtime")).alias("end_time"),
        lit(now).alias("requested_at"),
        lit(200).alias("http_status"),
        when(feature_count > 0, LANDED).otherwise(NO_EVENTS).alias("status_code"),
        zeroifnull(feature_count).alias("features"),
        lit(now.date()).alias("ingest_date"),
    )
    metric_exprs = {
        "feature_count": zeroifnull(F.sum(feature_count)),
        "empty_responses": count_if(feature_count == 0),
    }
    log_entries, counts = materialize_with_metrics(log_entries, metric_exprs)
    return FetchResult(features, requests=log_entries, **counts)


def land_features(
    fetch_result: FetchResult, lake: Lake, run_id: str | None = None
) -> bool:
    """Append the features to the raw layer, at most once per ``run_id``. Returns whether this call wrote them.

    Requests are logged after the write, so an interruption can make a landed period look missing but never the reverse.
    """
    if written := write_landing(fetch_result.features, lake.landing, run_id):
        if fetch_result.requests is not None:
            request_log_table(lake.feed_requests).append(fetch_result.requests)
        log.info(
            "landed %d features; %d responses had none",
            fetch_result.feature_count,
            fetch_result.empty_responses,
        )
    else:
        log.warning("run %s has landed its features before; nothing was added", run_id)
    return written


def parse_landing(lines: DataFrame, lake: Lake) -> DataFrame:
    """Write valid lines as typed events and quarantine the rest unchanged. Returns the parse result for every line.

    Both outputs are partitioned by arrival date. The partitions in ``lines`` are overwritten, so pass complete days.
    """
    is_valid = col("status") == "ok"
    raw_columns = [
        when(~is_valid, col(name)).alias(name) for name in ("file_path", "line")
    ]
    columns = ["delivery_id", "arrival_date", "status", *TYPED_COLUMNS, *raw_columns]
    classified = materialize(classify_lines(lines).select(*columns))
    dates = collect_distinct_dates(classified, "arrival_date")
    outputs = {
        f"{lake.derived}/events": classified.filter(is_valid).drop(
            "status", "file_path", "line"
        ),
        f"{lake.quarantine}/lines": classified.filter(~is_valid).drop(*TYPED_COLUMNS),
    }
    for path, df in outputs.items():
        table = FileTable(path, df.schema, "arrival_date")
        table.recover(lines.sparkSession)
        table.rewrite(df, dates)
    return classified.select("delivery_id", "status", *TYPED_COLUMNS)
