"""Gold file table, clustered by time with per-partition time bounds so that range queries can prune partitions.

A row's ``quake_date`` is not guaranteed to match its ``quake_time``, so pruning must use the stored bounds rather than
the partition date. Every write widens the bounds to the full days its rows fall on before those rows become visible,
and clustering tightens them to the exact min and max. After a crash they may be too wide, but never too narrow.
"""

from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    spark_partition_id,
    struct,
    unix_micros,
)

from tremorlake.functions.times import DAY, TimeRange, to_microseconds, time_bucket
from tremorlake.schemas import GOLD_SCHEMA
from tremorlake.session import with_time_statistics
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.folder import (
    Dates,
    FileTable,
    collect_distinct_dates,
    is_in_dates,
)

ROWS_PER_ROW_GROUP = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class PartitionBounds:
    """Bounds of a partition's timestamps in epoch microseconds, or None if it has none. Exact if ``clustered``."""

    first: int | None = None
    last: int | None = None
    clustered: bool = False

    def meets(self, time_range: TimeRange) -> bool:
        start, end = (
            to_microseconds(timestamp - _EPOCH)
            for timestamp in (time_range.start, time_range.end)
        )
        return self.first is not None and self.first <= end and start <= self.last

    def with_day(self, day_start: int | None) -> Self:
        """Return the bounds widened to cover the full day beginning at ``day_start``."""
        endpoints = (
            []
            if day_start is None
            else [day_start, day_start + to_microseconds(DAY) - 1]
        )
        endpoints += [] if self.first is None else [self.first, self.last]
        return PartitionBounds(
            min(endpoints, default=None), max(endpoints, default=None)
        )


BoundsByDate = dict[date | None, PartitionBounds]


@dataclass(frozen=True)
class GoldFileTable(FileTable):
    """File table that stores time bounds in a hidden subdirectory. Recluster it after an external tool adds rows."""

    def bounds(self, spark: SparkSession) -> BoundsByDate | None:
        """Return the bounds per partition, or None if the table was written externally and not clustered since."""
        metadata = FileSystemClient(spark, self.path).read_latest_note(
            f"{self.path}/_time_bounds"
        )
        return (
            None
            if metadata is None
            else {
                day and date.fromisoformat(day): PartitionBounds(*values)
                for day, *values in metadata
            }
        )

    def cluster(
        self,
        spark: SparkSession,
        dates: Dates | None = None,
        rows_per_group: int = ROWS_PER_ROW_GROUP,
    ) -> Dates:
        """Rewrite partitions sorted by time across files, store their exact bounds, and return the rewritten dates.

        Defaults to the partitions written since they were last clustered. Row values are unchanged.
        """
        self.recover(spark)
        bounds = self.bounds(spark) or {}
        existing_dates = self.dates(spark)
        if dates is None:
            dates = {
                day
                for day in existing_dates
                if not bounds.get(day, PartitionBounds()).clustered
            }
        # Always include partitions without bounds, because readers assume the stored bounds are complete.
        if dates := existing_dates.intersection(dates) | existing_dates.difference(
            bounds
        ):
            self._replace_dates(
                spark,
                dates,
                partial(self._write_clustered, self.read(spark, dates), rows_per_group),
            )
            time_micros = unix_micros("quake_time")
            stats = (
                self.read(spark, dates)
                .groupBy("quake_date")
                .agg(F.min(time_micros), F.max(time_micros))
                .collect()
            )
            exact_bounds = {
                day: PartitionBounds(first, last, clustered=True)
                for day, first, last in stats
            }
            self._store_bounds(
                spark,
                bounds
                | dict.fromkeys(dates, PartitionBounds(clustered=True))
                | exact_bounds,
            )
        return dates

    def write_files(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        observation = Observation()
        previous_bounds = self.bounds(spark)
        can_track_bounds = previous_bounds is not None or not self.dates(spark)
        days_metric = collect_set(
            struct("quake_date", unix_micros(time_bucket("quake_time", DAY)))
        ).alias("seen")
        with with_time_statistics(spark):
            output_df = self._arranged(
                df,
                lambda rebalanced_df: rebalanced_df.observe(observation, days_metric),
            )
            self._writer(output_df).partitionBy("quake_date").save(path)
        if can_track_bounds:
            widened_bounds = dict(previous_bounds or {})
            for day, day_start in observation.get["seen"]:
                widened_bounds[day] = widened_bounds.get(
                    day, PartitionBounds()
                ).with_day(day_start)
            if widened_bounds != previous_bounds:
                self._store_bounds(spark, widened_bounds)

    def _write_clustered(self, df: DataFrame, rows_per_group: int, path: str) -> None:
        """Write range-partitioned so large dates span several tasks, salting with ``origin`` to split duplicates."""
        sort_cols = ["quake_date", "quake_time"]
        partitioned_df = (
            df.withColumn("origin", spark_partition_id())
            .repartitionByRange(*sort_cols, "origin")
            .drop("origin")
        )
        writer = self._writer(
            partitioned_df.sortWithinPartitions(*sort_cols)
        ).partitionBy("quake_date")
        with with_time_statistics(df.sparkSession):
            writer.option("parquet.block.row.count.limit", rows_per_group).save(path)

    def _store_bounds(self, spark: SparkSession, bounds: BoundsByDate) -> None:
        metadata = [
            (day and day.isoformat(), *astuple(day_bounds))
            for day, day_bounds in bounds.items()
        ]
        FileSystemClient(spark, self.path).add_note(
            f"{self.path}/_time_bounds", metadata
        )


def gold_file_table(
    path: str, provider: str = "parquet", journal_path: str | None = None
) -> GoldFileTable:
    return GoldFileTable(
        path, GOLD_SCHEMA, "quake_date", provider, ("quake_time",), journal_path
    )


def filter_time_range(
    gold_df: DataFrame, time_range: TimeRange, bounds: BoundsByDate | None
) -> DataFrame:
    """Filter a date-partitioned gold table to a time range, including matching rows in other dates' partitions.

    Without stored bounds, ``quake_time`` is scanned in the other partitions to find those with matching rows. Where
    the files have statistics, that scan reads only the statistics.
    """
    date_col = col("quake_date")
    in_range_df = gold_df.filter(time_range.contains("quake_time"))
    start_date = time_range.start.date()
    end_date = time_range.end.date()
    date_filter = date_col.between(start_date, end_date) | date_col.isNull()
    if bounds is None:
        return in_range_df.filter(
            _or_in_dates(
                date_filter,
                collect_distinct_dates(in_range_df.filter(~date_filter), "quake_date"),
            )
        )
    selected_dates = {
        day for day in bounds if day is None or start_date <= day <= end_date
    }
    overlapping_dates = {
        day for day, day_bounds in bounds.items() if day_bounds.meets(time_range)
    }
    if selected_dates - overlapping_dates:
        date_filter &= ~is_in_dates(
            "quake_date", selected_dates - overlapping_dates
        ).eqNullSafe(True)
    return in_range_df.filter(
        _or_in_dates(date_filter, overlapping_dates - selected_dates)
    )


def _or_in_dates(condition: Column, dates: Dates) -> Column:
    return condition | is_in_dates("quake_date", dates) if dates else condition
