"""Tests for publishing to the gold table, both standalone and as the final workflow stage."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    NOW,
    SimulatedCrash,
    make_archive_response,
    parse_utc,
    bag,
    read_data_files,
    failing,
    feature,
    make_df,
    hourly,
    layer_row,
    lines,
    tuples,
    weather_record,
)
from tremorlake.operators.quality import QualityError
from tremorlake.plans import publish, workflow
from tremorlake.plans.ingest import extract_response_features
from tremorlake.plans.workflow import WorkflowOptions, run_daily, run_workflow
from tremorlake.schemas import (
    FEED_RESPONSE_SCHEMA,
    GOLD_SCHEMA,
    PROCESSED_SCHEMA,
    WEATHER_RECORD_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
)
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.landing import read_landing, write_landing
from tremorlake.sources.tables import CatalogTable, Table, gold_table, read_gold
from tremorlake.sources.weather_service import RecordedWeatherService
from tremorlake.sources.weather_store import write_weather

OTHER_DAY = "2024-01-16 10:00:00"


def processed(spark, *rows):
    return make_df(spark, rows, PROCESSED_SCHEMA)


@pytest.mark.parametrize("provider", ["parquet", "orc"])
def test_append_creates_table_and_matches_columns_by_name(spark, lake, provider):
    gold = gold_table(lake.gold.name, lake.gold.folder.path, provider)
    df = processed(spark, layer_row("a"), layer_row(None, None))
    publish.publish_all(df, gold)
    publish.publish_all(df.select(*reversed(df.columns)), gold)
    assert gold.read(spark).schema == GOLD_SCHEMA
    assert [
        column.name
        for column in spark.catalog.listColumns(gold.name)
        if column.isPartition
    ] == ["quake_date"]
    assert bag(gold.read(spark)) == bag(df.union(df), *GOLD_SCHEMA.names)


def test_publishes_to_managed_table(spark, lake):
    gold = CatalogTable(lake.gold.name)
    df = processed(spark, layer_row("a"), layer_row(None, None))
    for _ in range(2):
        publish.publish_all(df, gold)
    assert bag(read_gold(spark, gold.name)) == bag(df.union(df), *GOLD_SCHEMA.names)


def test_catalog_migration_is_idempotent_and_leaves_source_files_unchanged(spark, lake):
    publish.publish_all(processed(spark, layer_row("old")), lake.gold)
    files_before = read_data_files(lake.gold.folder.path)
    gold = CatalogTable(f"spark_catalog.{lake.gold.name}_managed", "orc")
    for _ in range(2):
        publish.migrate_to_catalog(spark, lake.gold.folder, gold)
    failing_df = processed(spark, layer_row("bad")).withColumn(
        "id", raise_error("bad row").cast("string")
    )
    with pytest.raises(Exception, match="bad row"):
        publish.publish_all(failing_df, gold, "first")
    with failing(
        FileSystemClient, "write_note", SimulatedCrash(), matching="batch-first"
    ), pytest.raises(SimulatedCrash):
        publish.publish_all(processed(spark, layer_row("new")), gold, "first")
    publish.publish_all(processed(spark, layer_row("new")), gold, "first")
    assert bag(gold.read(spark), "id") == [("new",), ("old",)]
    assert read_data_files(lake.gold.folder.path) == files_before


def test_rejects_managed_table_with_mismatched_schema(spark, lake):
    table_name = f"default.{lake.gold.name.replace('.', '_')}"
    processed(spark).select(*GOLD_SCHEMA.names).withColumn(
        "magnitude", lit("text")
    ).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="magnitude"):
        publish.publish_all(processed(spark, layer_row("a")), CatalogTable(table_name))
    assert spark.table(table_name).isEmpty()


@pytest.mark.parametrize("step", ["create", "_list_new_dates"])
def test_catalog_failure_leaves_gold_unchanged(spark, lake, step):
    publish.publish_all(processed(spark, layer_row("old")), lake.gold)
    files_before = read_data_files(lake.gold.folder.path)
    df = processed(spark, layer_row("a"), layer_row("b", OTHER_DAY))
    with failing(Table, step, OSError("catalog")), pytest.raises(OSError):
        publish.publish_all(df, lake.gold)
    assert read_data_files(lake.gold.folder.path) == files_before
    publish.publish_all(df, lake.gold)
    assert bag(lake.gold.read(spark), "id") == [("a",), ("b",), ("old",)]


def test_reports_rows_with_mismatched_partition_date(spark):
    df = processed(
        spark,
        layer_row("a"),
        layer_row("b", quake_date=parse_utc(OTHER_DAY).date()),
        layer_row("c", None),
    )
    assert publish.warn_on_partition_mismatch(df) == 1


def test_publish_new_is_idempotent_after_crash(spark, lake):
    # One event spans two date partitions. A crash between the two writes must not make it look already published.
    cross_partition_rows = [layer_row("a"), layer_row("a", quake_date=None)]
    df = processed(
        spark, *cross_partition_rows, layer_row(None, None), layer_row("b", OTHER_DAY)
    )
    with failing(
        FileSystemClient, "move", SimulatedCrash(), call=2, matching="quake_date="
    ), pytest.raises(SimulatedCrash):
        publish.publish_new(df, lake.gold)
    for _ in range(2):
        publish.publish_new(df, lake.gold)
        assert bag(lake.gold.read(spark), "id") == [(None,), ("a",), ("a",), ("b",)]


def test_quality_gate_publishes_valid_rows_and_quarantines_invalid_rows(spark, lake):
    publish.publish_all(processed(spark, layer_row("old")), lake.gold)
    df = processed(spark, *map(layer_row, ["old", "new", None, "twice", "twice"]))
    files_before = read_data_files(lake.gold.folder.path)
    for invalid_df, strict in ((df, True), (df.withColumn("latitude", lit(1)), False)):
        with pytest.raises(QualityError):
            publish.publish_with_quality_gate(
                invalid_df, lake.gold, lake.quarantine, strict
            )
    assert read_data_files(
        lake.gold.folder.path
    ) == files_before and not read_data_files(lake.quarantine)

    counts = publish.publish_with_quality_gate(df, lake.gold, lake.quarantine).counts
    assert counts == {
        "already_published": 1,
        "published": 1,
        "null_key": 1,
        "duplicate_key": 2,
    }
    assert bag(lake.gold.read(spark), "id") == [("new",), ("old",)]
    assert bag(spark.read.parquet(lake.quarantine), "id", "verdict") == [
        (None, "null_key"),
        *[("twice", "duplicate_key")] * 2,
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_merge_upserts_rows_and_rerun_rewrites_no_files(spark, lake, broadcast_keys):
    existing_rows = [
        layer_row("a"),
        layer_row("a", quake_date=None),
        layer_row("kept", OTHER_DAY),
        layer_row("kept", OTHER_DAY),
    ]
    publish.publish_all(processed(spark, *existing_rows), lake.gold)
    unaffected_files = read_data_files(f"{lake.gold.folder.path}/quake_date=2024-01-16")
    distant_weather_row = layer_row(
        "a", magnitude=0.5, weather_time=parse_utc("2024-01-15 12:00")
    )
    updates_df = processed(
        spark,
        distant_weather_row,
        layer_row("a", magnitude=2.0),
        layer_row("b"),
        layer_row(None),
    )

    result = publish.merge_into_gold(updates_df, lake.gold, broadcast_keys)
    assert result == publish.MergeResult(
        inserted_keys=1, replaced_keys=1, ignored_rows=1
    )
    assert bag(lake.gold.read(spark), "id", "magnitude") == [
        ("a", 2.0),
        ("b", 1.0),
        ("kept", 1.0),
        ("kept", 1.0),
    ]
    assert (
        read_data_files(f"{lake.gold.folder.path}/quake_date=2024-01-16")
        == unaffected_files
    )
    files_after_merge = read_data_files(lake.gold.folder.path)
    assert publish.merge_into_gold(
        updates_df, lake.gold, broadcast_keys
    ) == publish.MergeResult(0, 2, 1)
    assert read_data_files(lake.gold.folder.path) == files_after_merge


@pytest.mark.parametrize("job", ["merge", "compact"])
def test_rerun_completes_interrupted_gold_rewrite(spark, lake, job):
    df = processed(spark, layer_row("a"), layer_row("a"), layer_row("b", OTHER_DAY))
    publish.publish_all(df, lake.gold)

    def run_job():
        return (
            publish.merge_into_gold(df, lake.gold)
            if job == "merge"
            else publish.deduplicate_gold(spark, lake.gold)
        )

    with failing(
        FileSystemClient, "move", SimulatedCrash(), matching="/rows/"
    ), pytest.raises(SimulatedCrash):
        run_job()
    run_job()
    assert bag(lake.gold.read(spark), "id") == [("a",), ("b",)]
    assert lake.gold.read(spark).schema == GOLD_SCHEMA


@pytest.fixture
def filled(spark, lake):
    """Seed the lake with two events and two weather records in one cell and day, which join to four rows with two duplicate keys."""
    write_landing(lines(spark, [feature("a"), "not JSON", feature("b")]), lake.landing)
    write_weather(
        make_df(
            spark, [weather_record("k1"), weather_record("k2")], WEATHER_RECORD_SCHEMA
        ),
        lake.weather,
    )
    return lake


def test_each_workflow_run_appends_full_history_despite_audit_failures(spark, filled):
    report = run_workflow(spark, filled, "monday")
    assert [(check.check_name, check.value) for check in report if not check.ok] == [
        ("duplicate_groups", 2)
    ]
    assert spark.table(filled.processed.name).count() == 4
    run_workflow(spark, filled, "tuesday")
    run_workflow(spark, filled, "wednesday", WorkflowOptions(new_only=True))
    assert filled.gold.read(spark).count() == 8


def test_stage_failure_skips_downstream_stages(spark, filled):
    with pytest.raises(QualityError):
        run_workflow(spark, filled, "run", WorkflowOptions(strict=True))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_workflow(
            spark, replace(filled, landing=f"{filled.landing}-misspelt"), "run"
        )
    assert not filled.gold.folder.exists(spark)
    run_workflow(spark, filled, "run", WorkflowOptions(strict=True, one_per_event=True))
    assert filled.gold.read(spark).count() == 2


def test_retried_daily_run_lands_and_publishes_exactly_once(spark, lake):
    body = json.dumps({"features": [feature("a", mag=1.0), feature("b", mag=3.0)]})
    responses_df = make_df(
        spark,
        [{"fetch_id": 1, "fetched_at": NOW, "http_status": 200, "body": body}],
        FEED_RESPONSE_SCHEMA,
    )
    service = RecordedWeatherService(
        make_df(
            spark,
            [make_archive_response(hourly(["2024-01-15T10:00"], [7.5]))],
            WEATHER_RESPONSE_SCHEMA,
        )
    )
    with failing(Table, "_list_new_dates", SimulatedCrash()), pytest.raises(
        SimulatedCrash
    ):
        run_daily(extract_response_features(responses_df), service, lake, NOW)
    assert lake.gold.folder.read(spark).count() == 4

    trend_df = run_daily(extract_response_features(responses_df), service, lake, NOW)
    assert tuples(trend_df) == [(parse_utc("2024-01-15"), 4, 2.0, 7.5)]
    assert read_landing(spark, lake.landing).count() == 2


def test_retried_daily_run_resumes_from_landed_data_and_ignores_new_fetch(spark, lake):
    def fetch(event: dict):
        response = {
            "fetch_id": 1,
            "fetched_at": NOW,
            "http_status": 200,
            "body": json.dumps({"features": [event]}),
        }
        return extract_response_features(
            make_df(spark, [response], FEED_RESPONSE_SCHEMA)
        )

    service = RecordedWeatherService(
        make_df(
            spark,
            [make_archive_response(hourly(["2024-01-15T10:00"], [7.5]))],
            WEATHER_RESPONSE_SCHEMA,
        )
    )
    managed_lake = replace(lake, gold=CatalogTable(f"{lake.gold.name}_managed"))
    with failing(workflow, "enrich_events", SimulatedCrash()), pytest.raises(
        SimulatedCrash
    ):
        run_daily(fetch(feature("a", mag=1.0)), service, managed_lake, NOW)
    trend_df = run_daily(
        fetch(feature("b", position=(1.0, 2.0))), service, managed_lake, NOW
    )
    assert tuples(trend_df) == [(parse_utc("2024-01-15"), 1, 1.0, 7.5)]
