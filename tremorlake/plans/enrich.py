"""Populate and maintain the weather store."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from tremorlake.functions.times import TimeRange
from tremorlake.lake import Lake
from tremorlake.operators import enrich
from tremorlake.operators.ingest import parse_event_lines
from tremorlake.operators.keyed import union_all, semi_join_null_safe
from tremorlake.schemas import WEATHER_RECORD_SCHEMA
from tremorlake.scratch import materialize, materialize_with_metrics
from tremorlake.sources.folder import FileTable
from tremorlake.sources.key_index import KeySpan
from tremorlake.sources.landing import read_landing, read_latest_landing
from tremorlake.sources.weather_store import (
    read_done_keys,
    read_weather,
    read_weather_for_dates,
    write_weather,
)
from tremorlake.together import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichmentResult:
    """Delivery counts per outcome, the new weather ``records``, and the rejected deliveries (``lost``)."""

    outcomes: dict[str, int]
    records: DataFrame
    lost: DataFrame

    @property
    def enriched(self) -> int:
        return self.outcomes.get("enriched", 0)

    @property
    def skipped(self) -> int:
        return self.outcomes.get("skipped", 0)


def enrich_events(
    events: DataFrame, service: enrich.WeatherService, lake: Lake, today: date
) -> EnrichmentResult:
    """Write a weather record for every event whose key is not in the weather store yet.

    The store is the only state, so a rerun adds only the missing records. Deliveries that yield no record never fail
    the run; they are quarantined with their outcome.
    """
    result = fetch_missing_weather(
        events,
        make_stored_key_reader(events.sparkSession, lake.weather),
        service,
        today,
    )
    write_tasks = (
        [partial(write_weather, result.records, lake.weather)]
        if result.enriched
        else []
    )
    run_concurrently(
        events.sparkSession, partial(report, result, lake, today), *write_tasks
    )
    return result


def make_stored_key_reader(
    spark: SparkSession, store: FileTable
) -> Callable[[KeySpan], DataFrame]:
    """Recover any interrupted write, then return a function that reads the store's keys within a key range."""
    store.recover(spark)
    return partial(read_done_keys, spark, store)


def fetch_missing_weather(
    events: DataFrame,
    read_stored_keys: Callable[[KeySpan], DataFrame],
    service: enrich.WeatherService,
    today: date,
    keep: Literal["first", "last"] = "last",
) -> EnrichmentResult:
    """Fetch the missing weather records without writing them to the store.

    Two intermediate results are materialized: the parsed deliveries, and the matches for those that needed a lookup.
    All counts are collected as observed metrics during these two writes.
    """
    metric_exprs = KeySpan.totals() | enrich.enrichment_summary(
        enrich.UNUSABLE_OUTCOMES
    )
    keyed, metrics = materialize_with_metrics(
        enrich.prepare_enrichment_input(events), metric_exprs
    )
    span = KeySpan.from_totals(metrics)
    has_key = col("enrichment_key").isNotNull()
    pending = enrich.skip_enriched(
        keyed.filter(has_key), read_stored_keys(span), span.rows
    )
    matches = enrich.with_outcomes(
        enrich.match_weather(pending, service, today, span.rows)
    )
    matches, counts = materialize_with_metrics(
        matches, enrich.enrichment_summary(enrich.LOOKUP_OUTCOMES)
    )

    counts |= {"skipped": span.rows - sum(counts.values())} | {
        name: metrics[name] for name in enrich.UNUSABLE_OUTCOMES
    }
    rejected = union_all(
        [keyed.filter(~has_key), matches.filter(col("outcome") != "enriched")]
    )
    return EnrichmentResult(
        {outcome: count for outcome, count in counts.items() if count},
        enrich.weather_records(matches, keep),
        rejected.select("outcome", *enrich.LOOKUP_COLUMNS, "line"),
    )


def report(
    run: EnrichmentResult, lake: Lake, today: date, batch_id: str | None = None
) -> None:
    """Log the outcome counts and quarantine the deliveries that yielded no record."""
    if failures := {
        outcome: count
        for outcome, count in run.outcomes.items()
        if outcome not in ("enriched", "skipped")
    }:
        rejected = run.lost.withColumn("run_date", lit(today))
        FileTable(f"{lake.quarantine}/enrichment", rejected.schema, "run_date").append(
            rejected, batch_id
        )
        log.warning(
            "deliveries without a record: %s; see %s/enrichment",
            failures,
            lake.quarantine,
        )
    log.info("enriched %d deliveries and skipped %d", run.enriched, run.skipped)


def enrich_latest_landing(
    spark: SparkSession, service: enrich.WeatherService, lake: Lake, today: date
) -> EnrichmentResult | None:
    """Enrich today's landing partition, falling back to yesterday's if it is empty.

    Returns None and writes nothing if both are empty.
    """
    lines = read_latest_landing(spark, lake.landing, today)
    if lines is None:
        log.info("no lines landed on %s or the day before; nothing to enrich", today)
        return None
    return enrich_events(parse_event_lines(lines), service, lake, today)


def backfill(
    spark: SparkSession, service: enrich.WeatherService, lake: Lake, today: date
) -> EnrichmentResult:
    """Enrich the events that earlier runs missed, across all landing dates."""
    return enrich_events(
        parse_event_lines(read_landing(spark, lake.landing)), service, lake, today
    )


def refresh_from_archive(
    spark: SparkSession,
    service: enrich.WeatherService,
    lake: Lake,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Update stored readings with archive values where available. Returns all records with a ``refreshed`` flag.

    Only the files for dates in ``time_range`` are read, and only those containing a changed record are rewritten.
    """
    store = lake.weather
    dates = time_range and time_range.dates()
    store.recover(spark)
    stored = materialize(
        read_weather_for_dates(spark, store, dates)
        if dates
        else read_weather(spark, store)
    )
    is_changed = col("changed")
    metric_exprs = {
        "records": count_if(is_changed),
        "files": collect_set(when(is_changed, col("file_name"))),
    }
    records, changes = materialize_with_metrics(
        enrich.refresh_from_archive(stored, service, time_range), metric_exprs
    )
    # List the other files before the rewrite, which may move a record from a single-record file to a daily file.
    other_dfs = (
        [read_weather_for_dates(spark, store, dates, others=True)] if dates else []
    )
    if changes["files"]:
        store.rewrite(
            semi_join_null_safe(records, records.filter(is_changed), ["file_name"]),
            changes["files"],
        )
    log.info(
        "the archive changed %d records in %d files",
        changes["records"],
        len(changes["files"]),
    )
    return (
        union_all([records, *other_dfs])
        .fillna(False, ["refreshed"])
        .select(*WEATHER_RECORD_SCHEMA.names, "refreshed")
    )


def compact_weather(records: DataFrame, lake: Lake) -> DataFrame:
    """Write the records to a single typed table partitioned by ``weather_date``, and return it."""
    parsed = enrich.parse_weather_records(records)
    table = FileTable(f"{lake.derived}/weather", parsed.schema, "weather_date")
    table.overwrite(parsed)
    return table.read(records.sparkSession)
