"""Incrementally maintain one current gold row per event, and record every change in a change log.

Each run processes only the data that arrived since the previous run. It appends that data to its state tables,
recomputes the rows of the affected events, logs their diff against gold, and then rewrites the date partitions listed
in the log. Each step is either exactly-once or idempotent, so an interrupted run can simply be restarted.

Event versions are partitioned by date and sorted by a hash bucket of their id. A run reads only the partitions of its
new weather records, the buckets of its events, and its own batch of the change log.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, explode, lit
from pyspark.sql.types import StructField, StructType

from tremorlake.functions.buckets import hash_bucket, in_buckets
from tremorlake.functions.times import as_utc
from tremorlake.operators.history import current_versions
from tremorlake.operators.keyed import (
    union_all,
    semi_join_null_safe,
    anti_join_null_safe,
)
from tremorlake.operators.publish import compute_changeset
from tremorlake.operators.transform import (
    CELL_DAY_KEYS,
    QUAKE_COLUMNS,
    join_one_per_event,
    prepare_weather_for_join,
    standardized_event_columns,
)
from tremorlake.schemas import DATE, GOLD_SCHEMA, INT, TEXT
from tremorlake.scratch import materialize, materialize_with_metrics, temporary_results
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.folder import FileTable, collect_distinct_dates
from tremorlake.sources.tables import Table
from tremorlake.together import map_concurrently

log = logging.getLogger(__name__)

CHANGE_LOG_SCHEMA = StructType(
    [
        StructField("run", INT),
        StructField("change", TEXT),
        *GOLD_SCHEMA.fields,
        StructField("previous_date", DATE),
    ]
)


@dataclass(frozen=True)
class GoldSync:
    """Incremental sync that owns the ``gold`` table and stores its state and change ``log`` under ``path``."""

    gold: Table
    path: str

    @property
    def log(self) -> FileTable:
        return FileTable(f"{self.path}/changes", CHANGE_LOG_SCHEMA)

    def run(self, events: DataFrame, records: DataFrame, until: datetime) -> None:
        """Resume any interrupted run, then process the deliveries and weather records that arrived before ``until``.

        An event's gold row is its current version joined to the nearest-in-time weather record for its cell and day.
        Events without such a record have no row. Passing an ``until`` that was already reached is a no-op.
        """
        spark, until = events.sparkSession, as_utc(until)
        fs = FileSystemClient(spark, self.path)
        marker_dir = f"{self.path}/runs"
        run_number = (
            sum(name.endswith(".finished") for name in fs.names(marker_dir)) + 1
        )
        since = (
            datetime.fromisoformat(
                fs.read_note(f"{marker_dir}/{run_number - 1}.started")
            )
            if run_number > 1
            else None
        )
        while (
            fs.exists(start_marker := f"{marker_dir}/{run_number}.started")
            or since is None
            or since < until
        ):
            if not fs.exists(start_marker):
                fs.write_note(start_marker, until.isoformat())
            end = datetime.fromisoformat(fs.read_note(start_marker))
            inputs = _filter_between(events, "arrived_at", since, end), _filter_between(
                records, "written_at", since, end
            )
            with temporary_results(spark):
                self._take_in(run_number, *inputs)
            fs.write_note(f"{marker_dir}/{run_number}.finished", True)
            run_number, since = run_number + 1, end
        self.gold.register(spark)

    def _take_in(self, run_number: int, events: DataFrame, records: DataFrame) -> None:
        spark = events.sparkSession
        batch_id = f"run-{run_number}"
        events_with_id = events.filter(col("id").isNotNull()).withColumns(
            standardized_event_columns()
        )
        latest_versions = current_versions(
            events_with_id.select(
                "delivery_id", "updated_ms", "time_ms", *QUAKE_COLUMNS
            )
        )
        bucketed = latest_versions.withColumn("bucket", hash_bucket("id"))
        new_versions, new_weather = map_concurrently(
            spark, materialize, [bucketed, prepare_weather_for_join(records)]
        )
        versions = FileTable(
            f"{self.path}/versions",
            new_versions.schema,
            "quake_date",
            order=("bucket",),
        )
        weather = FileTable(f"{self.path}/weather", new_weather.schema, "quake_date")
        appends = [(versions, new_versions), (weather, new_weather)]
        map_concurrently(spark, lambda args: FileTable.append(*args, batch_id), appends)

        # An event is affected if it has a new version, or a new weather record matches any version's cell and day.
        matched = semi_join_null_safe(
            versions.read(spark, collect_distinct_dates(new_weather, "quake_date")),
            new_weather,
            CELL_DAY_KEYS,
        )
        ids = union_all([new_versions, matched]).select("id", "bucket").distinct()
        ids, metrics = materialize_with_metrics(ids, {"buckets": collect_set("bucket")})
        affected = materialize(
            semi_join_null_safe(
                versions.read(spark).filter(in_buckets(metrics["buckets"])), ids, ["id"]
            )
        )
        dates = collect_distinct_dates(affected, "quake_date")
        joinable = current_versions(affected).dropna(subset=CELL_DAY_KEYS)
        desired = join_one_per_event(joinable, weather.read(spark, dates))
        self.gold.folder.recover(spark)
        existing = semi_join_null_safe(
            self.gold.folder.read(spark, dates), affected, ["id"]
        )
        self.log.append(
            compute_changeset(desired, existing).withColumn("run", lit(run_number)),
            batch_id,
        )
        self._apply(spark, self.log.read_batch(spark, batch_id))

    def _apply(self, spark: SparkSession, changes: DataFrame) -> None:
        affected_dates = changes.select(
            explode(array("quake_date", "previous_date")).alias("day")
        )
        if dates := collect_distinct_dates(affected_dates, "day") - {None}:
            unchanged = anti_join_null_safe(
                self.gold.folder.read(spark, dates), changes, ["id"]
            )
            upserts = changes.filter(col("change") != "delete").select(
                *GOLD_SCHEMA.names
            )
            self.gold.folder.rewrite(unchanged.unionByName(upserts), dates)
        log.info("rewrote %d dates of %s", len(dates), self.gold.name)


def _filter_between(
    df: DataFrame, column: str, since: datetime | None, until: datetime
) -> DataFrame:
    filtered = df.filter(col(column) < until)
    return filtered.filter(col(column) >= since) if since else filtered
