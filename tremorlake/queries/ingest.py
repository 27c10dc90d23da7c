"""Queries for feed ingestion and the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.times import utc_date
from tremorlake.operators import ingest, monitoring
from tremorlake.plans.compaction import compact_landing
from tremorlake.plans.ingest import (
    extract_response_features,
    land_features,
    parse_landing,
)
from tremorlake.queries.replay import get_or_create_lake
from tremorlake.sources.landing import read_landing, write_landing
from tremorlake.sources.snapshot import Snapshot

_LANDED_FILES = 50


def ingest_feed_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feature in the logged feed responses to the landing zone as a JSON line and return the lines."""
    fetched = extract_response_features(
        Snapshot(spark, data_dir).table("feed_responses")
    )
    land_features(fetched, get_or_create_lake(spark))
    ingest_date = utc_date("arrived_at").alias("ingest_date")
    return fetched.features.select(
        "fetch_id", "position", ingest_date, "id", "time_ms", "line"
    )


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each feed request: events ingested (200), no events (204) or failed (500)."""
    return ingest.ingest_summary(Snapshot(spark, data_dir).table("feed_responses"))


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges to backfill for each feed because no successful request covers them."""
    return monitoring.feed_coverage_gaps(
        Snapshot(spark, data_dir).table("feed_responses")
    )


def parse_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed lines into a typed table, quarantine invalid ones, and return each line's status."""
    return parse_landing(
        Snapshot(spark, data_dir).lines(), get_or_create_lake(spark)
    ).withColumnRenamed("delivery_id", "line_id")


def compact_landing_files(
    spark: SparkSession, data_dir: str, target_bytes: int = 1 << 20
) -> DataFrame:
    """Write the lines to many small files, compact them up to ``target_bytes``, and return each line's new position."""
    lake = get_or_create_lake(spark)
    lines = Snapshot(spark, data_dir).lines()
    write_landing(
        lines, lake.landing, lines_per_file=lines.count() // _LANDED_FILES + 1
    )
    compact_landing(spark, lake.landing, target_bytes)
    return monitoring.with_line_positions(read_landing(spark, lake.landing))


def raw_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields found in the landed JSON, flagging those with type drift."""
    return monitoring.schema_audit(Snapshot(spark, data_dir).lines())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery delays per arrival date and the number of past event dates that received late data."""
    return monitoring.late_arrival_profile(Snapshot(spark, data_dir).events())
