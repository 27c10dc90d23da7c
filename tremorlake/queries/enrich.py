"""Queries for weather enrichment and the weather store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tremorlake.functions.events import event_time
from tremorlake.operators import enrich, fallback, monitoring, readings
from tremorlake.operators.ingest import parse_event_lines
from tremorlake.plans import enrich as jobs
from tremorlake.queries.replay import (
    SNAPSHOT_TIME,
    get_or_create_lake,
    recorded_weather_service,
    restore,
)
from tremorlake.schemas import LONG, MEASURES, TEXT, WEATHER_RECORD_SCHEMA, record
from tremorlake.scratch import materialize
from tremorlake.sources.literals import create_empty_df, create_small_df
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.weather_service import CachedWeatherService
from tremorlake.sources.weather_store import read_weather


def _route_pending_events(snapshot: Snapshot, now: datetime) -> DataFrame:
    pending_events = enrich.skip_enriched(
        enrich.filter_enrichable(snapshot.events()), snapshot.table("weather_records")
    )
    return enrich.route_requests(pending_events, now.date())


def enrich_latest_landing(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Enrich the latest landing directory and return the records added to the weather store."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore(snapshot, ["landing", "weather"])
    run = jobs.enrich_latest_landing(
        spark, recorded_weather_service(snapshot), lake, now.date()
    )
    return run.records if run else create_empty_df(spark, WEATHER_RECORD_SCHEMA)


def enrichment_run_outcomes(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Dry-run enrichment on the latest landing day and count lines per outcome. No records are stored."""
    snapshot = Snapshot(spark, data_dir)
    events = parse_event_lines(
        enrich.filter_latest_arrivals(snapshot.lines(), now.date())
    )
    run = jobs.fetch_missing_weather(
        events,
        lambda _: snapshot.table("weather_records"),
        recorded_weather_service(snapshot),
        now.date(),
    )
    return create_small_df(
        spark, list(run.outcomes.items()), record(outcome=TEXT, line_count=LONG)
    )


def enrich_backfill_history(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill weather for the full raw history and return the updated store, with new records flagged ``is_new``."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore(snapshot, ["weather"])
    run = jobs.enrich_events(
        snapshot.events(), recorded_weather_service(snapshot), lake, now.date()
    )
    new_keys = run.records.select("enrichment_key", lit(True).alias("is_new"))
    stored_records = read_weather(spark, lake.weather).select(
        *WEATHER_RECORD_SCHEMA.names
    )
    return stored_records.join(new_keys, "enrichment_key", "left").fillna(
        False, ["is_new"]
    )


def refresh_weather_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite stored readings with archive values and return the updated store."""
    snapshot = Snapshot(spark, data_dir)
    return jobs.refresh_from_archive(
        spark, recorded_weather_service(snapshot), restore(snapshot, ["weather"])
    )


def lookup_weather_requests(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Send deduplicated weather requests for unenriched events and return each with its cached response id."""
    snapshot = Snapshot(spark, data_dir)
    requests = materialize(
        enrich.distinct_requests(_route_pending_events(snapshot, now))
    )
    cache_path = get_or_create_lake(spark).weather_answers
    service = CachedWeatherService(
        recorded_weather_service(snapshot),
        cache_path,
        now.date(),
        requests_per_commit=None,
    )
    return enrich.with_response_ids(requests, service.respond(requests))


def match_nearest_hour(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the nearest hourly reading and its time difference for each delivery that has a weather response."""
    snapshot = Snapshot(spark, data_dir)
    events = enrich.filter_enrichable(snapshot.events()).select(
        "delivery_id", *enrich.LOOKUP_COLUMNS
    )
    matches = enrich.match_weather(
        events, recorded_weather_service(snapshot), now.date()
    )
    with_response = matches.filter(col("response_id").isNotNull())
    return with_response.select(
        "delivery_id",
        "response_id",
        "position",
        "reading_time",
        "distance_seconds",
        *MEASURES
    )


def compact_weather_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the weather records into one typed table, validating each against its enrichment key."""
    return jobs.compact_weather(
        Snapshot(spark, data_dir).table("weather_records"), get_or_create_lake(spark)
    )


def orphan_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather records with no matching event in the raw history or the recent landing files."""
    snapshot = Snapshot(spark, data_dir)
    records = snapshot.table("weather_records")
    return monitoring.orphan_weather_records(
        records, snapshot.events(), parse_event_lines(snapshot.lines())
    )


def flatten_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the hourly arrays in the weather responses into one row per reading."""
    return readings.flatten_hourly_readings(
        Snapshot(spark, data_dir).table("weather_responses")
    )


def weather_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather responses by source, fetch date and data quality status."""
    return readings.response_health(
        Snapshot(spark, data_dir).table("weather_responses")
    )


def forecast_archive_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for forecast readings against archive readings at the same location and time."""
    return readings.forecast_archive_error(
        Snapshot(spark, data_dir).table("weather_responses")
    )


def weather_before_quake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather readings over the six hours up to each delivery's event time."""
    snapshot = Snapshot(spark, data_dir)
    return readings.weather_before_quake(
        snapshot.events(), snapshot.table("weather_responses")
    )


def nearest_weather_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather record within 50 km and three hours for each unenriched delivery."""
    snapshot = Snapshot(spark, data_dir)
    return fallback.nearest_weather_fallback(
        snapshot.events(), snapshot.table("weather_records")
    )


def events_awaiting_weather(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the unenriched deliveries pending the next backfill, with the weather source each is routed to."""
    routed_events = _route_pending_events(Snapshot(spark, data_dir), now)
    return routed_events.select(
        "delivery_id",
        "enrichment_key",
        event_time().alias("event_time"),
        *enrich.REQUEST_KEY
    )


def weather_retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather requests that have never succeeded, flagging those that are retryable."""
    return readings.retry_backlog(Snapshot(spark, data_dir).table("weather_responses"))


def events_with_best_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its own weather record, or else the nearest one, without dropping or duplicating events."""
    snapshot = Snapshot(spark, data_dir)
    return fallback.events_with_best_weather(
        snapshot.events(), snapshot.table("weather_records")
    )
