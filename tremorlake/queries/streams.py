"""Streaming queries, each run until it has processed the entire snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from tremorlake.operators.ingest import parse_event_lines
from tremorlake.queries.replay import (
    SNAPSHOT_TIME,
    available_now_schedule,
    get_or_create_lake,
    recorded_weather_service,
    restore,
)
from tremorlake.schemas import WEATHER_RECORD_SCHEMA
from tremorlake.sources.landing import read_landing
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.weather_store import read_weather
from tremorlake.streaming import (
    bursts,
    enrichment,
    gold,
    landing,
    pairs,
    versions,
    workflow,
)


def stream_landing_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lines into the raw layer and return each line with its partition folder."""
    lake = get_or_create_lake(spark)
    lines = Snapshot(spark, data_dir).lines(streaming=True)
    landing.stream_landing(
        lines, lake.landing, available_now_schedule(lake)
    ).awaitTermination()
    return read_landing(spark, lake.landing).select("folder", "line")


def stream_landing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of malformed, invalid and late lines."""
    lake = get_or_create_lake(spark)
    lines = Snapshot(spark, data_dir).lines(streaming=True)
    table = landing.health_table(f"{lake.derived}/landing_health")
    landing.stream_landing_health(
        lines, table, available_now_schedule(lake)
    ).awaitTermination()
    return table.read(spark)


def stream_incremental_enrichment(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Incrementally enrich the raw history and return the records added to the weather store."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore(snapshot, ["weather"])
    events = snapshot.events(streaming=True)
    service = recorded_weather_service(snapshot)
    query = enrichment.stream_enrichment(
        events, lambda _: service, lake.weather, available_now_schedule(lake), now.date
    )
    query.awaitTermination()
    stored_records = read_weather(spark, lake.weather).select(
        *WEATHER_RECORD_SCHEMA.names
    )
    return stored_records.join(
        snapshot.table("weather_records"), "enrichment_key", "left_anti"
    )


def stream_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed lines into the version table and return the latest version of each event."""
    lake = get_or_create_lake(spark)
    table = versions.VersionTable.under(f"{lake.derived}/versions")
    events = parse_event_lines(Snapshot(spark, data_dir).lines(streaming=True))
    versions.stream_current_versions(
        events, table, available_now_schedule(lake)
    ).awaitTermination()
    return (
        table.read(spark).drop("event_date").withColumnRenamed("delivery_id", "line_id")
    )


def stream_daily_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily magnitude trend, with each revision superseding the event's previous version."""
    lake = get_or_create_lake(spark)
    version_table = versions.VersionTable.under(f"{lake.derived}/versions")
    trend_tables = versions.TrendTables.under(lake.derived)
    events = Snapshot(spark, data_dir).events(streaming=True)
    versions.stream_daily_magnitude(
        events, version_table, trend_tables, available_now_schedule(lake)
    ).awaitTermination()
    return trend_tables.daily.read(spark)


def stream_quake_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the delivery and weather record streams on grid cell and date, and return all matching pairs."""
    snapshot = Snapshot(spark, data_dir)
    lake = get_or_create_lake(spark)
    table = pairs.pairs_table(f"{lake.derived}/pairs")
    events = snapshot.events(streaming=True)
    weather_records = snapshot.table("weather_records", streaming=True)
    pairs.stream_pairs(
        events,
        weather_records,
        table,
        f"{lake.derived}/arrivals",
        available_now_schedule(lake),
    ).awaitTermination()
    return table.read(spark).drop("quake_date")


def stream_publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish distinct processed rows not yet in gold and return the resulting table."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore(snapshot, ["gold"])
    processed = snapshot.table("processed_quakes", streaming=True)
    gold.stream_publish(
        processed, lake.gold, available_now_schedule(lake)
    ).awaitTermination()
    return lake.gold.read(spark)


def stream_cell_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per grid cell with a one-hour gap and return bursts of three or more events."""
    lake = get_or_create_lake(spark)
    tables = bursts.BurstTables.under(f"{lake.derived}/bursts")
    bursts.stream_bursts(
        Snapshot(spark, data_dir).events(streaming=True),
        tables,
        available_now_schedule(lake),
    ).awaitTermination()
    return tables.read_bursts(spark)


def stream_landing_to_gold(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Enrich, join and publish landed lines in one stream, and summarise the resulting gold table by date."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore(snapshot, ["weather"])
    service = recorded_weather_service(snapshot)
    lines = snapshot.lines(streaming=True)
    workflow.stream_to_gold(
        lines, lambda _: service, lake, available_now_schedule(lake), now.date
    ).awaitTermination()
    return (
        lake.gold.current_rows(spark)
        .groupBy("quake_date")
        .agg(
            count("*").alias("gold_rows"),
            avg("magnitude").alias("avg_magnitude"),
            avg("temperature_2m").alias("avg_temperature"),
        )
    )
