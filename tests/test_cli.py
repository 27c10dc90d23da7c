import json
from functools import partial

import pytest

from tests.support import bag, read_data_files, feature, hourly
from tremorlake import cli
from tremorlake.sources.http import HttpClient

# Placeholder URLs; the HTTP client is stubbed, so no network requests are made.
FEED = ["--feed-url", "https://feed.invalid/query"]
WEATHER = [
    "--forecast-url",
    "https://weather.invalid/forecast",
    "--archive-url",
    "https://weather.invalid/archive",
]


@pytest.fixture
def run(spark, lake, tmp_path, monkeypatch):
    feed_body = json.dumps(
        {
            "features": [
                feature(event_id, "2024-01-30 10:30", mag=2.0) for event_id in "abc"
            ]
        }
    )
    weather_body = json.dumps({"hourly": hourly(["2024-01-30T10:00"], [7.5])})
    client_factory = partial(
        HttpClient,
        lambda url: (200, feed_body if "feed.invalid" in url else weather_body),
    )
    monkeypatch.setattr(cli, "HttpClient", client_factory)
    common_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--database",
        lake.gold.name.partition(".")[0],
        "--now",
        "2024-01-31",
    ]
    return lambda *args: cli.main([*args, *common_args], spark)


def test_daily_run_and_dashboard_refresh(spark, lake, run, capsys):
    run("daily", *FEED, *WEATHER)
    assert "7.5" in capsys.readouterr().out
    run("dashboard")
    assert bag(spark.read.csv(f"{lake.results}/*/distribution", header=True)) == [
        ("2.0", "9")
    ]


def test_ingest_missing_skips_already_ingested_range(lake, run):
    run("ingest", "--missing", *FEED)
    landing_files = read_data_files(lake.landing)
    run("ingest", "--missing", *FEED)
    assert landing_files and read_data_files(lake.landing) == landing_files


def test_jobs_run_individually(spark, lake, run):
    run("ingest", *FEED)
    run("enrich", *WEATHER)
    run("refresh-weather", *WEATHER)
    run("transform", "--changed-dates")
    run("audit")
    for job in ("audit", "publish"):
        with pytest.raises(SystemExit, match="failed checks: duplicate_groups"):
            run(job, "--strict")
    run("publish")
    assert lake.gold.read(spark).count() == 9
    run("compact")
    run("workflow", "--one-per-event", "--strict", "--new-only")
    run("publish", "--mode", "merge")
    assert bag(lake.gold.read(spark), "id") == [("a",), ("b",), ("c",)]
    run("derive")
    assert {name.partition("/")[0] for name in read_data_files(lake.derived)} == {
        "events",
        "current_events",
        "weather",
    }


def test_transform_new_files_builds_and_registers_processed_table(spark, lake, run):
    run("ingest", *FEED)
    run("enrich", *WEATHER)
    run("transform", "--new-files")
    assert lake.processed.read(spark).count() == 9


def test_enrichment_jobs_require_weather_urls(run):
    run("ingest", *FEED)
    for job_args in (["enrich"], ["stream", "enrichment", "--once"]):
        with pytest.raises(SystemExit, match="--forecast-url"):
            run(*job_args)


def test_streaming_jobs_consume_raw_layer(spark, lake, run):
    run("ingest", *FEED)
    for job in ("health", "enrichment", "trend", "bursts"):
        run("stream", job, "--once", *WEATHER)
    assert lake.weather.read(spark).count() == 3
    for table, column in (
        ("health", "lines"),
        ("trend/daily", "events"),
        ("bursts/runs", "events"),
    ):
        assert bag(spark.read.parquet(f"{lake.derived}/{table}"), column) == [(3,)]


def test_streaming_ingest_compaction_schema_inference_and_clustering_end_to_end(
    spark, lake, run
):
    run(
        "stream",
        "landing",
        "--once",
        *FEED,
        "--start",
        "2024-01-30T18:00",
        "--slice-hours",
        "6",
    )
    run("ingest", *FEED)
    run("enrich", *WEATHER)
    for job in ("compact-files", "index-weather"):
        run(job)
    assert [
        len(content.splitlines()) for content in read_data_files(lake.landing).values()
    ] == [6]
    run("transform", "--learn-schema", "--one-per-event")
    assert bag(spark.table(lake.processed.name), "id", "mag") == [
        (event_id, 2.0) for event_id in "abc"
    ]
    run("workflow", "--learn-schema")
    run("cluster")
    assert lake.gold.read(spark).count() == 18


def test_learn_trains_and_saves_models(spark, lake, run, odd_dir):
    run("restore", "--snapshot", odd_dir)
    for model in ("zones", "temperature", "blasts", "forecast"):
        run("learn", model)
        assert len(read_data_files(f"{lake.models}/{model}")) == 1
        assert not spark.read.csv(f"{lake.results}/*/{model}", header=True).isEmpty()


def test_snapshot_can_be_restored_and_queried(spark, lake, run, odd_dir, tmp_path):
    run("restore", "--snapshot", odd_dir)
    with pytest.raises(SystemExit, match="isn't empty"):
        run("restore", "--snapshot", odd_dir)
    assert (
        lake.gold.read(spark).count()
        == spark.read.parquet(f"{odd_dir}/gold_quakes.parquet").count()
    )
    cli.main(
        [
            "query",
            "most_recent_quakes",
            "--snapshot",
            odd_dir,
            "--output",
            str(tmp_path / "out"),
            "--format",
            "json",
        ],
        spark,
    )
    assert spark.read.json(str(tmp_path / "out")).count() == 100


def test_named_query_accepts_time_range_and_work_lake_options(
    spark, lake, odd_dir, tmp_path
):
    query_args = [
        "query",
        "dashboard_period_comparison",
        "--snapshot",
        odd_dir,
        "--format",
        "json",
    ]
    cli.main(
        [
            *query_args,
            "--now",
            "2024-01-20",
            "--days",
            "3",
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert bag(spark.read.json(str(tmp_path / "out")), "days", "period") == [
        (3, "current"),
        (3, "previous"),
    ]
    with pytest.raises(SystemExit, match="takes neither"):
        cli.main(
            ["query", "gold_column_profile", "--snapshot", odd_dir, "--days", "3"],
            spark,
        )

    lake_args = [
        "--work-lake",
        str(tmp_path / "lake"),
        "--database",
        lake.gold.name.partition(".")[0],
    ]
    cli.main(["query", "publish_gold_append", "--snapshot", odd_dir, *lake_args], spark)
    assert not lake.gold.read(spark).isEmpty()


def test_gold_migrates_to_managed_table_and_publishes_by_table_name(spark, lake, run):
    managed_args = ["--gold-table", f"{lake.gold.name.partition('.')[0]}_managed.gold"]
    run("ingest", *FEED)
    run("stream", "gold", "--once", *WEATHER)
    run("move-gold", *managed_args)
    run("workflow", *managed_args)
    run("publish", *managed_args)
    run("dashboard", *managed_args)
    assert (lake.gold.read(spark).count(), spark.table(managed_args[1]).count()) == (
        9,
        27,
    )
