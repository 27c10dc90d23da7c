"""Queries that build and audit the processed layer, plus the end-to-end workflows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, when

from tremorlake.functions.events import enrichment_key, has_position, has_time
from tremorlake.operators import monitoring, quality, transform
from tremorlake.operators.learned_schema import property_names, get_numeric_property
from tremorlake.plans.ingest import extract_response_features
from tremorlake.plans.transform import (
    read_inputs,
    rebuild_processed,
    rebuild_with_inferred_schema,
)
from tremorlake.plans.workflow import run_daily, run_workflow
from tremorlake.queries.replay import (
    SNAPSHOT_TIME,
    get_or_create_lake,
    recorded_weather_service,
    restore,
)
from tremorlake.schemas import MEASURES
from tremorlake.sources.landing import write_landing
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.tables import read_processed


def standardize_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw history as standardized events, including those the weather join would drop."""
    key_col = when(has_position() & has_time(), enrichment_key()).alias(
        "enrichment_key"
    )
    quakes = transform.standardize_events(Snapshot(spark, data_dir).events())
    return quakes.select("delivery_id", *transform.QUAKE_COLUMNS, key_col)


def standardize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather records prepared for the join: snapped to the grid, with typed time and date columns."""
    weather = transform.standardize_weather(
        Snapshot(spark, data_dir).table("weather_records")
    )
    return weather.select("enrichment_key", *transform.WEATHER_COLUMNS)


def transform_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the processed layer from the raw history JSON and the weather store."""
    lake = restore(Snapshot(spark, data_dir), ["history", "weather"])
    rebuild_processed(*read_inputs(spark, lake), lake.processed)
    return lake.processed.folder.read(spark)


def transform_one_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the processed layer, deduplicated on event id and time."""
    snapshot = Snapshot(spark, data_dir)
    table = get_or_create_lake(spark).processed
    rebuild_processed(
        snapshot.events(), snapshot.table("weather_records"), table, one_per_event=True
    )
    return table.folder.read(spark)


def transform_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed layer with a schema inferred from the first batch, then rebuild as the rest evolves it.

    Return the final layer with ``felt``, which is not in any declared schema, and each row's property names.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = restore(snapshot, ["weather"])
    lines = snapshot.lines()
    is_first_batch = col("arrived_at") == lines.select(F.min("arrived_at")).scalar()
    for batch in (lines.filter(is_first_batch), lines.filter(~is_first_batch)):
        write_landing(batch, lake.landing)
        table = rebuild_with_inferred_schema(spark, lake)
    processed = table.folder.read(spark)
    felt_col = get_numeric_property(processed, "felt")
    names_col = array_join(property_names(processed), ",")
    columns = [*transform.QUAKE_COLUMNS, "weather_time", *MEASURES]
    return processed.select(
        *columns, felt_col.alias("felt"), names_col.alias("property_names")
    )


def join_fanout_by_cell_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells and dates where the weather join would fan out, without running the join."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.join_fanout(snapshot.events(), snapshot.table("weather_records"))


def weather_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries per day that join to their own weather record, a neighbouring event's, or none."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.weather_coverage_by_day(
        snapshot.events(), snapshot.table("weather_records")
    )


def own_weather_lost_in_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries whose own weather record has a different grid cell or date, or cannot be joined at all."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.find_weather_join_misses(
        snapshot.events(), snapshot.table("weather_records")
    )


def register_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the processed layer as a catalog table, read it by name, and summarise it by date."""
    table = restore(Snapshot(spark, data_dir), ["processed"]).processed
    table.register(spark)
    return quality.date_summary(table.read(spark))


def quality_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed layer's data quality report: null keys, duplicate keys, column types and size."""
    return quality.quality_report(
        read_processed(
            spark, restore(Snapshot(spark, data_dir), ["processed"]).processed
        )
    )


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys counted in the data quality report, each with its cause."""
    return quality.duplicate_key_groups(
        Snapshot(spark, data_dir).table("processed_quakes")
    )


def workflow_raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform, register, audit and publish the landed lines, and return the resulting gold table."""
    lake = restore(Snapshot(spark, data_dir), ["landing", "weather", "gold"])
    run_workflow(spark, lake, run_id="replay")
    return lake.gold.read(spark)


def daily_run_feed_to_dashboard(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the daily pipeline on the logged feed responses in an empty lake and return the dashboard's daily trend."""
    snapshot = Snapshot(spark, data_dir)
    fetched = extract_response_features(snapshot.table("feed_responses"))
    return run_daily(
        fetched, recorded_weather_service(snapshot), get_or_create_lake(spark), now
    )
