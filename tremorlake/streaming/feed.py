"""Poll the event feed and write its features to the raw layer.

The stream offset is a timestamp. Each micro-batch requests the time slices that have ended since the last offset,
lands the valid responses and logs every request. If any request failed, the batch then fails, and its replay requests
only the slices that the log doesn't show as successful.
"""

import logging
from dataclasses import dataclass
from itertools import count
from time import sleep

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    current_timestamp,
    max_by,
    monotonically_increasing_id,
    struct,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.times import utc_date
from tremorlake.operators.ingest import FAILED, LANDED, NO_EVENTS, explode_features
from tremorlake.scratch import materialize
from tremorlake.sources.appends import IdempotentAppender
from tremorlake.sources.feed import (
    EventFeed,
    FeedError,
    is_at_slice_end,
    build_request_parameters,
)
from tremorlake.sources.feed_slices import SliceSchedule, read_slice_stream
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.folder import FileTable
from tremorlake.sources.landing import write_landing
from tremorlake.sources.literals import create_small_df
from tremorlake.sources.request_log import REQUEST_LOG_SCHEMA
from tremorlake.streaming.batches import StreamConfig, start_foreach_batch

log = logging.getLogger(__name__)

_SLICE = ["start_time", "end_time"]


@dataclass
class FeedPoller:
    """Lands each feature of the ``slices`` exactly once, unparsed and partitioned by its slice's end date."""

    feed: EventFeed
    slices: SliceSchedule
    landing: str
    requests: FileTable
    schedule: StreamConfig

    def __post_init__(self) -> None:
        self._failure: FeedError | None = None
        self._reached: int | None = None

    def run(self, spark: SparkSession) -> None:
        """Poll until stopped, retrying one trigger interval after a failed request.

        With an ``availableNow`` trigger, return once all due slices have landed, or raise if a request fails.
        """
        while True:
            target_offset = self.slices.due_until()
            try:
                self.start(spark).awaitTermination()
            except StreamingQueryException:
                if not self._failure:
                    raise
                if not self.schedule.every:
                    raise self._failure from None
                log.warning(
                    "%s; asking again in %s", self._failure, self.schedule.every
                )
                sleep(self.schedule.every.total_seconds())
            else:
                # A query that replays an interrupted batch stops after that batch, even if more slices are now due.
                if (
                    self.schedule.every
                    or self._reached is None
                    or self._reached >= target_offset
                ):
                    return

    def start(self, spark: SparkSession) -> StreamingQuery:
        """Start the stream from its checkpointed offset. A failed request terminates the query."""
        self._failure = self._reached = None
        FileSystemClient(spark, self.landing).make_folder(self.landing)
        return start_foreach_batch(
            read_slice_stream(spark, self.slices), self._deliver_batch, self.schedule
        )

    def _deliver_batch(self, slices_df: DataFrame, batch_id: str) -> None:
        end_time = col("end_time")
        parts = sorted(
            slices_df.groupBy("part")
            .agg(F.max(unix_seconds(end_time)), collect_set(utc_date(end_time)))
            .collect()
        )
        failed_count = 0
        for part, end_offset, dates in parts:
            attempt = self._next_attempt(slices_df.sparkSession, f"{batch_id}-{part}")
            self.requests.merge_small_files(slices_df.sparkSession, dates)
            succeeded_df = self.requests.read(slices_df.sparkSession, dates).filter(
                col("status_code") != FAILED
            )
            failed_count += self._deliver(
                slices_df.filter(col("part") == part).join(
                    succeeded_df, _SLICE, "left_anti"
                ),
                attempt,
            )
            self._reached = end_offset
        if failed_count:
            self._failure = FeedError(
                f"{failed_count} feed requests failed; see {self.requests.path}"
            )
            raise self._failure

    def _next_attempt(self, spark: SparkSession, name: str) -> str:
        """Return the first uncommitted attempt ID. Log the previous attempt in case it stopped before logging."""
        appender = IdempotentAppender(spark, self.landing)
        appender.settle()
        attempt_number = next(n for n in count() if not appender.has(f"{name}-{n}"))
        if attempt_number:
            self._log(spark, f"{name}-{attempt_number - 1}")
        return f"{name}-{attempt_number}"

    def _deliver(self, slices_df: DataFrame, attempt: str) -> int:
        """Request the slices, land and log the responses, and return the number of failed slices.

        The feed may respond differently on retry, so request statuses are journaled before the landing is committed.
        """
        spark = slices_df.sparkSession
        requests_df = slices_df.select(
            *_SLICE, *build_request_parameters(*map(col, _SLICE))
        )
        responses_df = explode_features(self.feed.respond(requests_df), keep_empty=True)
        should_land = (col("position").isNotNull() & ~is_at_slice_end()).alias("lands")
        responses_df = materialize(
            responses_df.select(
                *_SLICE, "http_status", "status_code", "position", "line", should_land
            )
        )

        statuses = _build_request_statuses(slices_df, responses_df).collect()
        FileSystemClient(spark, self.requests.path).add_note(
            self._notes(attempt), statuses
        )
        failed_starts = [
            row.start_time for row in statuses if row.status_code == FAILED
        ]
        features_df = responses_df.filter(
            col("lands") & ~unix_micros("start_time").isin(failed_starts)
        )
        sort_key = struct("start_time", "position", monotonically_increasing_id())
        lines_df = features_df.select(
            sort_key.alias("delivery_id"), col("end_time").alias("arrived_at"), "line"
        )
        write_landing(lines_df, self.landing, attempt)
        self._log(spark, attempt)
        log.info(
            "landed %d features of %d slices",
            sum(row.features for row in statuses),
            len(statuses) - len(failed_starts),
        )
        return len(failed_starts)

    def _log(self, spark: SparkSession, attempt: str) -> None:
        statuses_df = create_small_df(
            spark,
            FileSystemClient(spark, self.requests.path).read_latest_note(
                self._notes(attempt)
            ),
            REQUEST_LOG_SCHEMA,
        )
        self.requests.append(statuses_df, attempt)

    def _notes(self, attempt: str) -> str:
        return f"{self.requests.path}.journal/attempts/{attempt}"


def _build_request_statuses(slices_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Build one ``REQUEST_LOG_SCHEMA`` row per slice, with timestamps and dates as epoch numbers.

    A slice is marked as failed if any page of its response failed.
    """
    status = col("status_code")
    feature_count = col("features")
    summary_df = responses_df.groupBy(*_SLICE).agg(
        F.max(status).alias("status_code"),
        max_by("http_status", status).alias("http_status"),
        count_if("lands").alias("features"),
    )
    is_successful = (status != FAILED).eqNullSafe(True)
    return slices_df.join(summary_df, _SLICE, "left").select(
        *[unix_micros(name).alias(name) for name in _SLICE],
        unix_micros(current_timestamp()),
        "http_status",
        when(~is_successful, FAILED)
        .when(feature_count > 0, LANDED)
        .otherwise(NO_EVENTS)
        .alias("status_code"),
        when(is_successful, feature_count).otherwise(0).alias("features"),
        unix_date(utc_date("end_time")),
    )
