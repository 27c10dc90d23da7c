"""Incrementally maintain each event's current version and the daily magnitude trend.

Spark's state store holds the current version of each id and every date the event has had. A batch appends only the
versions it affects, so write volume scales with batch size rather than partition size. Once a partition accumulates
many small files it is compacted, which drops superseded versions and nets out the count deltas.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, explode, inline, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from tremorlake.functions.events import event_date
from tremorlake.operators.history import (
    current_versions,
    daily_magnitude,
    magnitude_count_deltas,
    net_changes,
)
from tremorlake.operators.keyed import greatest_per_key
from tremorlake.schemas import DATE, DOUBLE, LONG, TEXT, record
from tremorlake.sources.folder import (
    Dates,
    FileTable,
    collect_distinct_dates,
    is_in_dates,
)
from tremorlake.streaming.batches import StreamConfig, start_foreach_batch

DAILY_TREND_SCHEMA = record(
    quake_day=DATE, events=LONG, avg_magnitude=DOUBLE, max_magnitude=DOUBLE
)

_VERSION_FIELDS = {
    "updated_ms": LONG,
    "time_ms": LONG,
    "magnitude": DOUBLE,
    "longitude": DOUBLE,
    "latitude": DOUBLE,
}
_COLUMNS = ("id", "delivery_id", *_VERSION_FIELDS, "event_date")
_MAGNITUDE_COUNT_SCHEMA = record(quake_day=DATE, magnitude=DOUBLE, events=LONG)


@dataclass(frozen=True)
class VersionTable:
    """A merge-on-read table of event updates. For each id, the row with the highest ``deliveries`` count is current.

    An update is written to every ``day`` partition its event has been in, so each partition can be read independently.
    """

    updates: FileTable

    @classmethod
    def under(cls, path: str, delivery_id_type: DataType = LONG) -> Self:
        schema = record(
            id=TEXT,
            delivery_id=delivery_id_type,
            **_VERSION_FIELDS,
            event_date=DATE,
            deliveries=LONG,
            day=DATE,
        )
        return cls(FileTable(path, schema, "day"))

    def read(
        self,
        spark: SparkSession,
        dates: Dates | None = None,
        ids_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current version of each event, optionally limited to those now on ``dates`` and in ``ids_df``."""
        self.updates.require_settled(spark)
        updates_df = self.updates.read(spark, dates).drop("day")
        if ids_df is not None:
            updates_df = updates_df.join(ids_df, "id", "left_semi")
        current_df = greatest_per_key(updates_df, ["id"], "deliveries").select(
            *_COLUMNS
        )
        return (
            current_df
            if dates is None
            else current_df.filter(is_in_dates("event_date", dates))
        )

    def upsert(
        self, updates_df: DataFrame, batch_id: str, dates: Dates | None = None
    ) -> None:
        """Upsert a batch's versions. Pass the affected partitions as ``dates``, if known, to avoid recomputing them."""
        self.updates.append(
            updates_df.withColumn("day", explode("days.event_date")), batch_id
        )
        keep_latest = partial(greatest_per_key, keys=["id", "day"], order="deliveries")
        self.updates.merge_small_files(
            updates_df.sparkSession,
            dates or _get_affected_dates(updates_df),
            keep_latest,
        )


@dataclass(frozen=True)
class TrendTables:
    """The ``daily`` trend and its source ``tallies``: per-batch deltas of the event count by day and magnitude."""

    daily: FileTable
    tallies: FileTable

    @classmethod
    def under(cls, path: str) -> Self:
        return cls(
            FileTable(f"{path}/daily", DAILY_TREND_SCHEMA),
            FileTable(f"{path}/tallies", _MAGNITUDE_COUNT_SCHEMA, "quake_day"),
        )


def stream_current_versions(
    events_df: DataFrame, table: VersionTable, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert events into ``table`` by id, without looking up existing rows."""
    return start_foreach_batch(
        _get_affected_versions(events_df), table.upsert, schedule, "update"
    )


def stream_daily_magnitude(
    events_df: DataFrame,
    versions: VersionTable,
    trend: TrendTables,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Maintain the daily trend. Events are counted per magnitude because a revision can retract a day's maximum."""

    def update_trend(updates_df: DataFrame, batch_id: str) -> None:
        spark = updates_df.sparkSession
        dates = _get_affected_dates(updates_df)
        if not dates:
            return
        versions.updates.recover(spark)
        # Commit the deltas first, so a replay that recomputes them never finds this batch in the version table.
        trend.tallies.append(
            magnitude_count_deltas(
                versions.read(spark, dates, updates_df.select("id")), updates_df
            ),
            batch_id,
        )
        versions.upsert(updates_df, batch_id, dates)
        trend.tallies.merge_small_files(spark, dates, net_changes)

        trend.daily.recover(spark)
        unchanged_df = trend.daily.read(spark).filter(~is_in_dates("quake_day", dates))
        trend.daily.rewrite(
            unchanged_df.unionByName(
                daily_magnitude(trend.tallies.read(spark, dates))
            ).hint("rebalance")
        )

    return start_foreach_batch(
        _get_affected_versions(events_df), update_trend, schedule, "update"
    )


def _get_affected_dates(updates_df: DataFrame) -> Dates:
    return collect_distinct_dates(updates_df.select(inline("days")), "event_date")


def _get_affected_versions(events_df: DataFrame) -> DataFrame:
    deliveries_df = events_df.withColumn("event_date", event_date()).select(*_COLUMNS)
    # Wrap the date in a struct so that collect_set keeps nulls.
    event_dates = collect_set(struct("event_date")).alias("days")
    return current_versions(deliveries_df, event_dates, count("*").alias("deliveries"))
