"""Run the pipeline jobs in sequence. A failing stage raises, so downstream stages do not run."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from tremorlake.functions.times import as_utc, lookback_bounds
from tremorlake.lake import Lake
from tremorlake.operators.dashboard import daily_overview
from tremorlake.operators.enrich import WeatherService
from tremorlake.operators.ingest import parse_event_lines
from tremorlake.operators.quality import QualityError, quality_report
from tremorlake.plans.enrich import enrich_events
from tremorlake.plans.ingest import FetchResult, land_features
from tremorlake.plans.publish import publish_all, publish_new
from tremorlake.plans.transform import (
    read_inputs,
    rebuild_processed,
    rebuild_with_inferred_schema,
)
from tremorlake.scratch import temporary_results
from tremorlake.sources.landing import read_landed_batch
from tremorlake.sources.tables import read_gold, read_processed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkflowOptions:
    """The defaults use the declared schema, keep all join matches, only log failed checks, and publish all rows."""

    one_per_event: bool = False
    strict: bool = False
    new_only: bool = False
    learn_schema: bool = False


def audit(processed: DataFrame, strict: bool = False) -> list[Row]:
    """Run the data quality checks, then log and return the results. A failed check raises only with ``strict``."""
    report = quality_report(processed).collect()
    for check in report:
        log.log(
            logging.INFO if check.ok else logging.WARNING,
            "%s of %s: %d",
            check.check_name,
            check.subject,
            check.value,
        )
    if strict and (
        failed_checks := [
            f"{check.check_name} of {check.subject}" for check in report if not check.ok
        ]
    ):
        raise QualityError(f"failed checks: {', '.join(failed_checks)}")
    return report


def run_workflow(
    spark: SparkSession,
    lake: Lake,
    run_id: str,
    options: WorkflowOptions = WorkflowOptions(),
) -> list[Row]:
    """Transform the raw layer, register and audit the result, and publish it. Returns the quality report.

    To retry an interrupted run, pass the same ``run_id``; its rows are published to gold exactly once.
    """
    if options.learn_schema:
        rebuild_with_inferred_schema(spark, lake, options.one_per_event)
    else:
        rebuild_processed(
            *read_inputs(spark, lake), lake.processed, options.one_per_event
        )
        lake.processed.register(spark)
    processed = read_processed(spark, lake.processed)
    report = audit(processed, options.strict)
    (publish_new if options.new_only else publish_all)(processed, lake.gold, run_id)
    return report


def run_daily(
    fetch_result: FetchResult,
    service: WeatherService,
    lake: Lake,
    now: datetime,
    run_id: str | None = None,
    options: WorkflowOptions = WorkflowOptions(),
) -> DataFrame:
    """Land and enrich the fetched features, run the workflow, and return the last 30 days' trend from gold.

    ``run_id`` defaults to one derived from the date, so a same-day rerun resumes the first run without duplicating
    data. The rerun uses the lines that the first run landed and ignores its own ``fetch_result``.
    """
    spark = fetch_result.features.sparkSession
    today = as_utc(now).date()
    run_id = run_id or f"daily-{today}"
    lines = (
        fetch_result.features
        if land_features(fetch_result, lake, run_id)
        else read_landed_batch(spark, lake.landing, run_id)
    )
    if lines is not None:
        with temporary_results(spark):
            enrich_events(
                parse_event_lines(lines.select("delivery_id", "line")),
                service,
                lake,
                today,
            )
    run_workflow(spark, lake, run_id, options)
    time_range = lookback_bounds(now)
    return daily_overview(read_gold(spark, lake.gold.name, time_range), time_range)
