"""Incrementally sessionize events per cell. Late data can extend or merge sessions (runs) at any time."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import explode, lit, sequence, some
from pyspark.sql.streaming import StreamingQuery

from tremorlake.functions.times import DAY, utc_date
from tremorlake.operators import bursts
from tremorlake.operators.bursts import CELL_KEY
from tremorlake.operators.keyed import union_all
from tremorlake.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, record
from tremorlake.scratch import materialize
from tremorlake.sources.folder import FileTable, collect_distinct_dates
from tremorlake.streaming.batches import StreamConfig, start_foreach_batch

_CELL_FIELDS = dict.fromkeys(CELL_KEY, DOUBLE)
_OBSERVATION_SCHEMA = record(
    **_CELL_FIELDS, id=TEXT, time=TIMESTAMP, day=DATE, magnitude=DOUBLE
)
_RUN_SCHEMA = record(
    **_CELL_FIELDS,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    events=LONG,
    max_magnitude=DOUBLE,
    last_day=DATE,
)


@dataclass(frozen=True)
class BurstTables:
    """Observations partitioned by day, and session snapshots (even single-event ones) partitioned by end date."""

    sightings: FileTable
    runs: FileTable

    @classmethod
    def under(cls, path: str) -> Self:
        return cls(
            FileTable(f"{path}/sightings", _OBSERVATION_SCHEMA, "day"),
            FileTable(f"{path}/runs", _RUN_SCHEMA, "last_day"),
        )

    def read_runs(self, spark: SparkSession) -> DataFrame:
        self.runs.require_settled(spark)
        return bursts.merge_session_summaries(self.runs.read(spark))

    def read_bursts(self, spark: SparkSession) -> DataFrame:
        return bursts.filter_bursts(self.read_runs(spark))


def stream_bursts(
    events_df: DataFrame, tables: BurstTables, schedule: StreamConfig
) -> StreamingQuery:
    """Recompute and append only the sessions each batch affects, using the observations from the dates they span."""

    def update_sessions(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        batch_dates = collect_distinct_dates(batch_df, "day")
        if not batch_dates:
            return
        tables.sightings.append(batch_df.distinct(), batch_id)
        tables.runs.recover(spark)
        # Sessions that ended more than a day before the batch's earliest date cannot be affected.
        candidates_df = tables.runs.read(
            spark,
            [day for day in tables.runs.dates(spark) if day >= min(batch_dates) - DAY],
        )
        bounds_df = materialize(
            bursts.get_session_bounds(
                _get_affected_spans(bursts.hourly_spans(batch_df), candidates_df)
            )
        )
        dates_df = bounds_df.select(
            explode(sequence(utc_date("first_time"), utc_date("last_time"))).alias(
                "day"
            )
        )
        session_dates = collect_distinct_dates(dates_df, "day")
        tables.runs.append(
            bursts.summarize_sessions(
                bounds_df, tables.sightings.read(spark, session_dates)
            ),
            batch_id,
        )
        tables.sightings.merge_small_files(spark, batch_dates, lambda df: df.distinct())
        tables.runs.merge_small_files(spark, session_dates, _get_latest_run_states)

    return start_foreach_batch(
        bursts.get_cell_observations(events_df), update_sessions, schedule
    )


def _get_latest_run_states(runs: DataFrame) -> DataFrame:
    return bursts.merge_session_summaries(runs).withColumn(
        "last_day", utc_date("last_time")
    )


def _get_affected_spans(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the new spans and the stored sessions they merge with, labeled with the resulting session ID."""
    same_cells_df = stored_df.select(*CELL_KEY, "first_time", "last_time").join(
        new_df, list(CELL_KEY), "left_semi"
    )
    spans_df = union_all(
        [
            new_df.withColumn("is_new", lit(True)),
            same_cells_df.withColumn("is_new", lit(False)),
        ]
    )
    sessionized_df = bursts.assign_session_ids(spans_df).withColumn(
        "touched", some("is_new").over(Window.partitionBy(*CELL_KEY, "run"))
    )
    return sessionized_df.filter("touched").drop("touched")
