"""Queries that publish to, maintain and audit the gold table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tremorlake.functions.times import HOUR, TimeRange, lookback_bounds, utc_date
from tremorlake.operators import quality
from tremorlake.operators.keyed import join_null_safe, union_all
from tremorlake.plans import publish, revisions
from tremorlake.queries.replay import (
    SNAPSHOT_TIME,
    managed_gold_table,
    get_or_create_lake,
    restore,
)
from tremorlake.schemas import DATE, TIMESTAMP, record
from tremorlake.scratch import materialize
from tremorlake.sources.literals import create_small_df
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.tables import read_gold, read_processed

_BUSY_HOUR = datetime(2024, 1, 12, 4, tzinfo=UTC)
_PROBED_RANGES = {
    "hour_rows": TimeRange(_BUSY_HOUR, _BUSY_HOUR + HOUR),
    "month_rows": lookback_bounds(SNAPSHOT_TIME),
}

# Cutoff time of each revision sync run. The last run covers all data.
_RUN_TIMES = (
    datetime(2024, 1, 11, tzinfo=UTC),
    datetime(2024, 1, 22, tzinfo=UTC),
    SNAPSHOT_TIME,
    datetime(9999, 1, 1, tzinfo=UTC),
)


def publish_gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the entire processed layer to gold and return the resulting table."""
    lake = restore(Snapshot(spark, data_dir), ["processed", "gold"])
    publish.publish_all(read_processed(spark, lake.processed), lake.gold)
    return lake.gold.read(spark)


def publish_gold_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append processed rows for events not yet in gold and return the resulting table."""
    snapshot = Snapshot(spark, data_dir)
    gold = restore(snapshot, ["gold"]).gold
    publish.publish_new(snapshot.table("processed_quakes"), gold)
    return gold.read(spark)


def publish_gold_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid processed rows, quarantine invalid ones, and return every row with its verdict."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore(snapshot, ["gold"])
    processed = snapshot.stored_table("processed_quakes")
    return publish.publish_with_quality_gate(
        processed, lake.gold, f"{lake.quarantine}/processed"
    ).rows


def merge_processed_into_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert processed rows into gold by event key and return the resulting table."""
    snapshot = Snapshot(spark, data_dir)
    gold = restore(snapshot, ["gold"]).gold
    publish.merge_into_gold(snapshot.table("processed_quakes"), gold)
    return gold.read(spark)


def compact_gold_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate gold and return each distinct row with its original number of copies."""
    return publish.deduplicate_gold(
        spark, restore(Snapshot(spark, data_dir), ["gold"]).gold
    )


def publish_gold_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate gold to a managed catalog table, publish to it by name, and return summary statistics per date."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore(snapshot, ["gold"])
    gold = managed_gold_table(lake)
    publish.migrate_to_catalog(spark, lake.gold.folder, gold)
    counts_before = materialize(gold.read(spark).groupBy("quake_date").count())
    publish.publish_all(snapshot.table("processed_quakes"), gold)
    return quality.growth_by_date(counts_before, gold.read(spark))


def cluster_gold_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster gold by time and return each date's row counts, stored time bounds, and hour and month range matches."""
    gold = restore(Snapshot(spark, data_dir), ["gold"]).gold
    publish.cluster_gold(spark, gold)

    date_col = col("quake_date")
    is_misdated = col("quake_time").isNotNull() & ~date_col.eqNullSafe(
        utc_date("quake_time")
    )
    flag_dfs = [
        gold.read(spark).select(
            date_col, lit(True).alias("row_count"), is_misdated.alias("misdated_rows")
        )
    ]
    for name, time_range in _PROBED_RANGES.items():
        flag_dfs.append(
            read_gold(spark, gold.name, time_range).select(
                date_col, lit(True).alias(name)
            )
        )
    count_cols = ["row_count", "misdated_rows", *_PROBED_RANGES]
    counts = (
        union_all(flag_dfs)
        .groupBy(date_col)
        .agg(*[count_if(name).alias(name) for name in count_cols])
    )

    bounds_rows = [
        (date, bounds.first, bounds.last)
        for date, bounds in gold.folder.bounds(spark).items()
    ]
    bounds_df = create_small_df(
        spark,
        bounds_rows,
        record(quake_date=DATE, min_time=TIMESTAMP, max_time=TIMESTAMP),
    )
    return join_null_safe(counts, bounds_df, ["quake_date"]).select(
        date_col, count_cols[0], "min_time", "max_time", *count_cols[1:]
    )


def sync_gold_with_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync gold to one current row per event over four runs and return the change log."""
    snapshot = Snapshot(spark, data_dir)
    lake = get_or_create_lake(spark)
    sync = revisions.GoldSync(lake.gold, f"{lake.derived}/sync")
    for until in _RUN_TIMES:
        sync.run(snapshot.events(), snapshot.table("weather_records"), until)
    return sync.log.read(spark).drop("previous_date")


def reconcile_processed_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the processed layer with gold, counting unpublished, changed and gold-only keys per date."""
    snapshot = Snapshot(spark, data_dir)
    return quality.reconcile(
        snapshot.table("processed_quakes"), snapshot.table("gold_quakes")
    )


def gold_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile gold's numeric columns per date, including null and out-of-range counts."""
    return quality.column_profile(Snapshot(spark, data_dir).table("gold_quakes"))


def daily_mean_repeat_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily mean magnitude over rows and over distinct events to measure the bias from duplicates."""
    return quality.duplicate_bias(Snapshot(spark, data_dir).table("gold_quakes"))
