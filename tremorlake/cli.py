"""Command-line interface with one subcommand per job. Scheduling is left to the caller."""

import argparse
import inspect
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from tremorlake.functions.times import DASHBOARD_DAYS, as_utc, lookback_bounds
from tremorlake.lake import Lake
from tremorlake.operators.ingest import parse_event_lines
from tremorlake.operators.quality import QualityError
from tremorlake.plans import (
    arrivals,
    enrich,
    ingest,
    publish,
    reports,
    revisions,
    training,
    transform,
    workflow,
)
from tremorlake.plans.compaction import (
    TARGET_BYTES,
    compact_landing,
    compact_weather_files,
)
from tremorlake.queries.catalog import QUERIES
from tremorlake.queries.replay import LAYERS, SNAPSHOT_TIME, replaying_in, restore
from tremorlake.scratch import temporary_results
from tremorlake.session import build_session
from tremorlake.sources.feed import FeedError, HttpFeed
from tremorlake.sources.feed_slices import SliceSchedule
from tremorlake.sources.files import FileSystemClient, make_file_timestamp
from tremorlake.sources.http import CONNECTIONS, HttpClient
from tremorlake.sources.key_index import KeyIndex
from tremorlake.sources.landing import (
    MAX_BYTES_PER_BATCH,
    read_landing_stream,
    read_landing,
)
from tremorlake.sources.request_log import request_log_table
from tremorlake.sources.results import export_result
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.tables import CatalogTable, read_processed
from tremorlake.sources.weather_service import HttpWeatherService, CachedWeatherService
from tremorlake.sources.weather_store import read_weather
from tremorlake.streaming import bursts, enrichment, landing, versions
from tremorlake.streaming.batches import BUFFER_INTERVAL, StreamConfig
from tremorlake.streaming.feed import FeedPoller
from tremorlake.streaming.workflow import stream_to_gold

Arguments = argparse.Namespace


def _build_lake(args: Arguments) -> Lake:
    lake = Lake.under(args.lake, args.database)
    managed_table = getattr(args, "gold_table", None)
    return (
        replace(lake, gold=CatalogTable(managed_table, args.gold_format))
        if managed_table
        else lake
    )


def _resolve_now(args: Arguments) -> datetime:
    return as_utc(args.now or datetime.now(UTC))


def _build_feed(args: Arguments) -> HttpFeed:
    if not args.feed_url:
        raise SystemExit("this job needs --feed-url")
    return HttpFeed(args.feed_url, HttpClient(connections=args.connections))


def _fetch_features(spark: SparkSession, args: Arguments) -> ingest.FetchResult:
    now = _resolve_now(args)
    time_range = lookback_bounds(now, args.days)
    if args.missing:
        return ingest.fetch_features_in_gaps(
            spark, _build_feed(args), _build_lake(args), time_range, now
        )
    return ingest.fetch_features_in_range(spark, _build_feed(args), time_range, now)


def _build_weather_factory(args: Arguments) -> Callable[[date], CachedWeatherService]:
    """Return a factory that creates the cached weather service for a given run date."""
    if not (args.forecast_url and args.archive_url):
        raise SystemExit("this job needs --forecast-url and --archive-url")
    service = HttpWeatherService(
        args.forecast_url, args.archive_url, HttpClient(connections=args.connections)
    )
    return partial(CachedWeatherService, service, _build_lake(args).weather_answers)


def _build_options(args: Arguments) -> workflow.WorkflowOptions:
    return workflow.WorkflowOptions(
        args.one_per_event, args.strict, args.new_only, args.learn_schema
    )


def run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest recent events from the feed into the raw layer."""
    ingest.land_features(_fetch_features(spark, args), _build_lake(args), args.run_id)


def run_enrich(spark: SparkSession, args: Arguments) -> None:
    """Fetch and store weather for events that have no weather record."""
    today = _resolve_now(args).date()
    job = enrich.backfill if args.backfill else enrich.enrich_latest_landing
    job(spark, _build_weather_factory(args)(today), _build_lake(args), today)


def run_refresh_weather(spark: SparkSession, args: Arguments) -> None:
    """Replace recent weather readings with values from the archive service."""
    now = _resolve_now(args)
    enrich.refresh_from_archive(
        spark,
        _build_weather_factory(args)(now.date()),
        _build_lake(args),
        lookback_bounds(now, args.days),
    )


def run_transform(spark: SparkSession, args: Arguments) -> None:
    """Build the processed layer and register it in the catalog."""
    if args.learn_schema and (args.new_files or args.changed_dates):
        raise SystemExit(
            "a learned schema may widen any column, so --learn-schema rebuilds the whole layer"
        )
    lake = _build_lake(args)
    if args.learn_schema:
        transform.rebuild_with_inferred_schema(spark, lake, args.one_per_event)
    elif args.new_files:
        arrivals.process_new_files(spark, lake)
    elif args.changed_dates:
        transform.rebuild_changed_dates(
            *transform.read_inputs(spark, lake), lake.processed
        )
    else:
        transform.rebuild_processed(
            *transform.read_inputs(spark, lake), lake.processed, args.one_per_event
        )
    lake.processed.register(spark)


def run_audit(spark: SparkSession, args: Arguments) -> None:
    """Run data quality checks on the processed layer."""
    processed_df = read_processed(spark, _build_lake(args).processed)
    publish.warn_on_partition_mismatch(processed_df)
    workflow.audit(processed_df, args.strict)


def run_publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the processed layer to gold."""
    if args.gold_table and args.mode == "merge":
        raise SystemExit("a table that the catalog manages is only appended to")
    lake = _build_lake(args)
    processed_df = read_processed(spark, lake.processed)
    publish.warn_on_partition_mismatch(processed_df)
    if args.strict:
        workflow.audit(processed_df, strict=True)
    match args.mode:
        case "append":
            publish.publish_all(processed_df, lake.gold, args.run_id)
        case "new-only":
            publish.publish_new(processed_df, lake.gold, args.run_id)
        case "gated":
            publish.publish_with_quality_gate(
                processed_df, lake.gold, f"{lake.quarantine}/processed"
            )
        case "merge":
            publish.merge_into_gold(processed_df, lake.gold)


def run_move_gold(spark: SparkSession, args: Arguments) -> None:
    """Load the lake's gold folder, once, into the table that --gold-table names."""
    if not args.gold_table:
        raise SystemExit("this job needs --gold-table")
    publish.migrate_to_catalog(
        spark, Lake.under(args.lake, args.database).gold.folder, _build_lake(args).gold
    )


def run_sync(spark: SparkSession, args: Arguments) -> None:
    """Upsert data received since the last sync into gold, keeping one current row per event, and log the changes."""
    lake = _build_lake(args)
    revisions.GoldSync(lake.gold, f"{lake.derived}/sync").run(
        *transform.read_inputs(spark, lake), _resolve_now(args)
    )


def run_compact(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the gold table."""
    publish.deduplicate_gold(spark, _build_lake(args).gold)


def run_compact_files(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in the raw layer and the weather store."""
    lake = _build_lake(args)
    dates = (
        lookback_bounds(_resolve_now(args), args.days).dates() if args.days else None
    )
    compact_landing(spark, lake.landing, args.target_bytes, dates)
    compact_weather_files(spark, lake.weather, args.target_bytes)


def run_index_weather(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the key index after an external tool has modified the weather store on object storage."""
    store = _build_lake(args).weather
    store.recover(spark)
    KeyIndex(spark, store.path).rebuild(read_weather(spark, store))


def run_cluster(spark: SparkSession, args: Arguments) -> None:
    """Cluster the gold table by time and store each date's time bounds."""
    publish.cluster_gold(spark, _build_lake(args).gold, args.every_date)


def run_derive(spark: SparkSession, args: Arguments) -> None:
    """Materialize the raw layer as typed tables: events, current event versions and weather."""
    lake = _build_lake(args)
    lines_df = read_landing(spark, lake.landing)
    ingest.parse_landing(lines_df, lake)
    reports.write_current_versions(
        parse_event_lines(lines_df), f"{lake.derived}/current_events"
    )
    enrich.compact_weather(read_weather(spark, lake.weather), lake)


def run_workflow(spark: SparkSession, args: Arguments) -> None:
    """Transform, register, audit and publish."""
    run_id = args.run_id or uuid.uuid4().hex
    print(f"to restart this run, pass --run-id {run_id}", flush=True)
    workflow.run_workflow(spark, _build_lake(args), run_id, _build_options(args))


def run_daily(spark: SparkSession, args: Arguments) -> None:
    """Ingest, enrich, run the workflow, and show the daily trend."""
    now = _resolve_now(args)
    service = _build_weather_factory(args)(now.date())
    trend_df = workflow.run_daily(
        _fetch_features(spark, args),
        service,
        _build_lake(args),
        now,
        args.run_id,
        _build_options(args),
    )
    trend_df.show(DASHBOARD_DAYS + 1)


def run_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute and export the four dashboard panels."""
    lake = _build_lake(args)
    lake.gold.register(spark)
    time_range = lookback_bounds(_resolve_now(args), args.days)
    panels = reports.refresh_dashboard(
        spark, lake.gold.name, lake.results, time_range, args.format
    )
    reports.summarize_panels(panels).show()


def run_learn(spark: SparkSession, args: Arguments) -> None:
    """Train and save a model, then export its results."""
    lake, now = _build_lake(args), _resolve_now(args)
    (events_df, weather_df), model_path = (
        transform.read_inputs(spark, lake),
        f"{lake.models}/{args.model}",
    )
    match args.model:
        case "zones":
            result_df = training.train_zone_model(events_df, model_path)
        case "temperature":
            result_df = training.train_temperature_model(
                weather_df, now - training.TEMPERATURE_HOLDOUT_PERIOD, model_path
            ).rows
        case "blasts":
            result_df = training.train_blast_classifier(
                events_df, now - training.BLAST_HOLDOUT_PERIOD, model_path
            ).rows
        case "forecast":
            result_df = training.forecast_weekly_events(
                events_df, now.date(), model_path, since=args.since
            )
    export_result(
        result_df, f"{lake.results}/{make_file_timestamp()}/{args.model}", args.format
    )


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream the feed into the raw layer, or run a streaming job that reads from that layer."""
    lake = _build_lake(args)
    stream_config = StreamConfig(
        f"{lake.checkpoints}/{args.job}", None if args.once else BUFFER_INTERVAL
    )
    if args.job != "landing":
        _run_landing_stream(spark, args, lake, stream_config)
    elif args.start:
        slice_schedule = SliceSchedule(
            args.start,
            timedelta(hours=args.slice_hours),
            partial(_resolve_now, Arguments(now=args.now)),
        )
        FeedPoller(
            _build_feed(args),
            slice_schedule,
            lake.landing,
            request_log_table(lake.feed_requests),
            stream_config,
        ).run(spark)
    else:
        raise SystemExit("this job needs --start")


def _run_landing_stream(
    spark: SparkSession, args: Arguments, lake: Lake, schedule: StreamConfig
) -> None:
    lines_df = read_landing_stream(
        spark, lake.landing, args.batch_bytes, schedule.checkpoint
    )
    events_df = parse_event_lines(lines_df)
    output_path = f"{lake.derived}/{args.job}"
    match args.job:
        case "health":
            query = landing.stream_landing_health(
                lines_df, landing.health_table(output_path), schedule
            )
        case "enrichment":
            query = enrichment.stream_enrichment(
                events_df,
                _build_weather_factory(args),
                lake.weather,
                schedule,
                lambda: _resolve_now(args).date(),
            )
        case "trend":
            version_table = versions.VersionTable.under(
                f"{output_path}/versions", lines_df.schema["delivery_id"].dataType
            )
            query = versions.stream_daily_magnitude(
                events_df,
                version_table,
                versions.TrendTables.under(output_path),
                schedule,
            )
        case "bursts":
            query = bursts.stream_bursts(
                events_df, bursts.BurstTables.under(output_path), schedule
            )
        case "gold":
            query = stream_to_gold(
                lines_df,
                _build_weather_factory(args),
                lake,
                schedule,
                lambda: _resolve_now(args).date(),
            )
    query.awaitTermination()


def run_restore(spark: SparkSession, args: Arguments) -> None:
    """Restore a snapshot into a new lake."""
    if FileSystemClient(spark, args.lake).names(args.lake):
        raise SystemExit(f"{args.lake} isn't empty; restore into a new folder")
    restore(Snapshot(spark, args.snapshot), LAYERS, _build_lake(args))


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a snapshot."""
    query = QUERIES[args.name]
    now = as_utc(args.now or SNAPSHOT_TIME)
    time_range = lookback_bounds(now, args.days or DASHBOARD_DAYS)
    time_kwargs = (
        {"now": now, "time_range": time_range, "time_ranges": [time_range]}
        if args.now or args.days
        else {}
    )
    query_kwargs = {
        name: value
        for name, value in time_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    if time_kwargs and not query_kwargs:
        raise SystemExit(f"{args.name} takes neither --now nor --days")
    if args.work_lake and FileSystemClient(spark, args.work_lake).names(args.work_lake):
        raise SystemExit(f"{args.work_lake} isn't empty; name a new folder")
    with replaying_in(args.work_lake and Lake.under(args.work_lake, args.database)):
        result_df = query(spark, args.snapshot, **query_kwargs)
    if args.output:
        export_result(result_df, args.output, args.format)
    else:
        result_df.show()


# Shared option definitions, keyed by name. Each subcommand lists the ones it accepts.
_OPTIONS = {
    "lake": {"required": True, "help": "root folder of the lake"},
    "database": {"default": "tremorlake", "help": "catalog database of its tables"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "the current time, UTC unless it names a zone",
    },
    "days": {
        "type": float,
        "default": DASHBOARD_DAYS,
        "help": "length of the range that ends now",
    },
    "run-id": {
        "help": "name of the run; repeating it finishes that run instead of appending again"
    },
    "feed-url": {"help": "query address of the GeoJSON event feed"},
    "missing": {
        "action": "store_true",
        "help": "fetch only the periods of the range that no logged request covers",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "when the first slice starts; a restart goes on where it was",
    },
    "slice-hours": {
        "type": float,
        "default": 24,
        "help": "length of the time slice that one request asks for",
    },
    "forecast-url": {"help": "address of the hourly forecast"},
    "archive-url": {"help": "address of the hourly archive"},
    "connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "most requests to a service at one time",
    },
    "backfill": {
        "action": "store_true",
        "help": "read every landing date, not only the latest",
    },
    "one-per-event": {
        "action": "store_true",
        "help": "keep one row per event instead of every pair",
    },
    "new-files": {
        "action": "store_true",
        "help": "read only the files that are new since the last such run",
    },
    "changed-dates": {
        "action": "store_true",
        "help": "rewrite only the dates that arrivals have changed",
    },
    "learn-schema": {
        "action": "store_true",
        "help": "learn the schema from the files, and keep every property",
    },
    "target-bytes": {
        "type": int,
        "default": TARGET_BYTES,
        "help": "size of a merged file",
    },
    "every-date": {
        "action": "store_true",
        "help": "also take the dates that no job has written since the last run",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "first day that the feed covers in full, for the forecast",
    },
    "strict": {"action": "store_true", "help": "fail on any quality finding"},
    "new-only": {
        "action": "store_true",
        "help": "publish only the events that gold lacks",
    },
    "mode": {"choices": ("append", "new-only", "gated", "merge"), "default": "append"},
    "gold-table": {
        "help": "publish to and read this catalog-managed [catalog.]database.table instead of the folder"
    },
    "gold-format": {
        "default": "parquet",
        "help": "format of that table, if it has to be created",
    },
    "batch-bytes": {
        "type": int,
        "default": MAX_BYTES_PER_BATCH,
        "help": "most landed bytes in one micro-batch",
    },
    "work-lake": {
        "help": "empty folder for what the query stores; without it that is temporary"
    },
    "once": {"action": "store_true", "help": "catch up and stop"},
    "snapshot": {"required": True, "help": "folder of the snapshot's Parquet tables"},
    "output": {
        "help": "new folder for the result; without it the first rows are shown"
    },
    "format": {"default": "csv", "help": "format of stored results"},
}
_LAKE = ("lake", "database", "now")
_WEATHER = ("forecast-url", "archive-url", "connections")
_GOLD = ("gold-table", "gold-format")
_WORKFLOW = ("run-id", "one-per-event", "learn-schema", "strict", "new-only", *_GOLD)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tremorlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler, **defaults)
        return subparser

    add_command(
        "ingest",
        run_ingest,
        *_LAKE,
        "feed-url",
        "connections",
        "days",
        "missing",
        "run-id",
        days=1,
    )
    add_command("enrich", run_enrich, *_LAKE, *_WEATHER, "backfill")
    add_command("refresh-weather", run_refresh_weather, *_LAKE, *_WEATHER, "days")
    mode_group = add_command(
        "transform", run_transform, *_LAKE, "learn-schema"
    ).add_mutually_exclusive_group()
    for option in ("one-per-event", "changed-dates", "new-files"):
        mode_group.add_argument(f"--{option}", **_OPTIONS[option])
    add_command("audit", run_audit, *_LAKE, "strict")
    add_command("publish", run_publish, *_LAKE, "mode", "run-id", "strict", *_GOLD)
    add_command("move-gold", run_move_gold, *_LAKE, *_GOLD)
    add_command("sync", run_sync, *_LAKE)
    add_command("compact", run_compact, *_LAKE)
    add_command(
        "compact-files", run_compact_files, *_LAKE, "target-bytes", "days", days=None
    )
    add_command("index-weather", run_index_weather, *_LAKE)
    add_command("cluster", run_cluster, *_LAKE, *_GOLD, "every-date")
    add_command("derive", run_derive, *_LAKE)
    add_command("workflow", run_workflow, *_LAKE, *_WORKFLOW)
    add_command(
        "daily",
        run_daily,
        *_LAKE,
        "feed-url",
        "days",
        "missing",
        *_WEATHER,
        *_WORKFLOW,
        days=1,
    )
    add_command("dashboard", run_dashboard, *_LAKE, *_GOLD, "days", "format")
    learn_parser = add_command("learn", run_learn, *_LAKE, "format", "since")
    learn_parser.add_argument(
        "model", choices=("zones", "temperature", "blasts", "forecast")
    )
    polling_options = "feed-url", "start", "slice-hours"
    stream_parser = add_command(
        "stream",
        run_stream,
        *_LAKE,
        *polling_options,
        *_WEATHER,
        *_GOLD,
        "once",
        "batch-bytes",
    )
    stream_parser.add_argument(
        "job", choices=("landing", "health", "enrichment", "trend", "bursts", "gold")
    )
    add_command("restore", run_restore, *_LAKE, "snapshot")
    query_options = (
        "snapshot",
        "output",
        "format",
        "now",
        "days",
        "work-lake",
        "database",
    )
    query_parser = add_command("query", run_query, *query_options, days=None)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tremorlake").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with temporary_results(spark):
            args.run(spark, args)
    except (FeedError, QualityError) as error:
        raise SystemExit(str(error)) from error
