"""Streaming tests that feed the edge-case snapshot in three parts, restarting after each and replaying one batch.

Each stream's final output must match the reference SQL run over the full snapshot.
"""

from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.support import (
    TODAY,
    make_arrow_table,
    assert_same_rows,
    parse_utc,
    bag,
    read_data_files,
    deliveries,
    failing,
    feature,
    run_sql,
    write_snapshot,
)
from tremorlake.operators.ingest import parse_event_lines
from tremorlake.queries import streams_sql
from tremorlake.queries.replay import (
    available_now_schedule,
    recorded_weather_service,
    restore,
)
from tremorlake.schemas import RAW_QUAKE_SCHEMA, WEATHER_RECORD_SCHEMA
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.landing import read_landing
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.weather_store import read_weather
from tremorlake.streaming import bursts, enrichment, gold, landing, pairs, versions
from tremorlake.streaming.batches import StreamConfig

NUM_PARTS = 3


class IncrementalSnapshot:
    """A snapshot whose tables are loaded one part at a time to simulate streaming input."""

    def __init__(self, spark, source: str, folder: Path) -> None:
        self.source = source
        self.folder = folder
        self.snapshot = Snapshot(spark, str(folder))

    def add(self, table: str, part: int, order: str | None = None) -> None:
        rows = pq.read_table(f"{self.source}/{table}.parquet")
        part_size = -(-rows.num_rows // NUM_PARTS)
        target_dir = self.folder / f"{table}.parquet"
        target_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            (rows.sort_by(order) if order else rows).slice(part * part_size, part_size),
            target_dir / f"{part}.parquet",
        )

    def run(
        self,
        start_query: Callable[[Snapshot], StreamingQuery],
        *tables: str,
        order: str | None = None,
    ) -> None:
        for part in range(NUM_PARTS):
            for table in tables:
                self.add(table, part, order)
            if part == 1:
                # Fail the batch after all its writes but before Spark commits it, so it is replayed on restart.
                injected_failure = failing(
                    FileSystemClient, "remove", OSError("stopped"), matching="/job-"
                )
                with injected_failure, pytest.raises(StreamingQueryException):
                    start_query(self.snapshot).awaitTermination()
            start_query(self.snapshot).awaitTermination()


@pytest.fixture
def feeder(spark, odd_dir, tmp_path) -> IncrementalSnapshot:
    return IncrementalSnapshot(spark, odd_dir, tmp_path / "arriving")


def test_landing(spark, lake, feeder, odd_dir):
    feeder.run(
        lambda source: landing.stream_landing(
            source.lines(True), lake.landing, available_now_schedule(lake)
        ),
        "raw_lines",
    )
    landing_df = read_landing(spark, lake.landing).select("folder", "line")
    assert_same_rows(landing_df, run_sql(streams_sql.STREAM_LANDING_DELIVERY, odd_dir))


def test_landing_trigger_defaults_to_one_minute(spark, lake, feeder):
    feeder.add("raw_lines", 0)
    query = landing.stream_landing(
        feeder.snapshot.lines(True), lake.landing, StreamConfig(lake.checkpoints)
    )
    try:
        assert (
            query._jsq.streamingQuery().trigger().toString()
            == "ProcessingTimeTrigger(60000)"
        )
    finally:
        query.stop()


def test_landing_health(spark, lake, feeder, odd_dir):
    table = landing.health_table(lake.derived)
    feeder.run(
        lambda source: landing.stream_landing_health(
            source.lines(True), table, available_now_schedule(lake)
        ),
        "raw_lines",
    )
    assert_same_rows(
        table.read(spark), run_sql(streams_sql.STREAM_LANDING_HEALTH, odd_dir)
    )


def test_enrichment(spark, lake, feeder, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    existing_files = read_data_files(restore(snapshot, ["weather"], lake).weather.path)

    def start_query(source):
        service = recorded_weather_service(snapshot)
        return enrichment.stream_enrichment(
            source.events(True),
            lambda _: service,
            lake.weather,
            available_now_schedule(lake),
            lambda: TODAY,
        )

    feeder.run(start_query, "raw_quakes", order="delivery_id")
    new_records_df = read_weather(spark, lake.weather).join(
        snapshot.table("weather_records"), "enrichment_key", "left_anti"
    )
    assert_same_rows(
        new_records_df.select(*WEATHER_RECORD_SCHEMA.names),
        run_sql(streams_sql.STREAM_INCREMENTAL_ENRICHMENT, odd_dir),
    )
    assert existing_files.items() <= read_data_files(lake.weather.path).items()


def test_current_versions(spark, lake, feeder, odd_dir):
    table = versions.VersionTable.under(lake.derived)
    feeder.run(
        lambda source: versions.stream_current_versions(
            parse_event_lines(source.lines(True)), table, available_now_schedule(lake)
        ),
        "raw_lines",
    )
    current_df = (
        table.read(spark).drop("event_date").withColumnRenamed("delivery_id", "line_id")
    )
    assert_same_rows(current_df, run_sql(streams_sql.STREAM_LATEST_VERSIONS, odd_dir))


def start_daily_magnitude(lake):
    table = versions.VersionTable.under(f"{lake.derived}/versions")
    trend = versions.TrendTables.under(lake.derived)
    return trend.daily, lambda source: versions.stream_daily_magnitude(
        source.events(True), table, trend, available_now_schedule(lake)
    )


def test_daily_magnitude(spark, lake, feeder, odd_dir):
    daily_table, start_query = start_daily_magnitude(lake)
    feeder.run(start_query, "raw_quakes")
    assert_same_rows(
        daily_table.read(spark), run_sql(streams_sql.STREAM_DAILY_MAGNITUDE, odd_dir)
    )


def test_revision_retracts_daily_max_and_removes_empty_day(spark, lake, tmp_path):
    versions_in_order = [
        *[
            feature("a", "2024-01-10", mag=7.0, updated=1),
            feature("b", "2024-01-11", mag=2.0, updated=1),
        ],
        *[
            feature("a", "2024-01-11", mag=6.0, updated=2),
            feature("c", "2024-01-12", mag=1.0),
        ],
        *[
            feature("a", "2024-01-11", mag=1.0, updated=3),
            feature("b", "2024-01-10", mag=9.0, updated=0),
        ],
    ]
    source_dir = write_snapshot(tmp_path, {"raw_quakes": deliveries(versions_in_order)})
    daily_table, start_query = start_daily_magnitude(lake)
    IncrementalSnapshot(spark, source_dir, tmp_path / "arriving").run(
        start_query, "raw_quakes"
    )
    assert bag(daily_table.read(spark)) == [
        (parse_utc("2024-01-11").date(), 2, 1.5, 2.0),
        (parse_utc("2024-01-12").date(), 1, 1.0, 1.0),
    ]
    table = versions.VersionTable.under(f"{lake.derived}/versions")
    assert bag(table.read(spark, [parse_utc("2024-01-10").date()])) == []
    assert bag(
        table.read(spark, [parse_utc("2024-01-11").date()]), "id", "magnitude"
    ) == [("a", 1.0), ("b", 2.0)]


def test_small_batch_appends_without_rewriting_existing_files(spark, lake, tmp_path):
    initial_events = [
        feature(f"e{index}", position=(index, 10.0), updated=1) for index in range(50)
    ]
    version_table = versions.VersionTable.under(f"{lake.derived}/versions")
    burst_tables = bursts.BurstTables.under(lake.derived)
    source_dir = tmp_path / "raw_quakes.parquet"
    files_after_batch = []
    source_dir.mkdir()
    for part, features in enumerate(
        [initial_events, [feature("e7", position=(7, 10.0), mag=5.0, updated=2)]]
    ):
        pq.write_table(
            make_arrow_table(deliveries(features), RAW_QUAKE_SCHEMA),
            source_dir / f"{part}.parquet",
        )
        events_df = Snapshot(spark, str(tmp_path)).events(True)
        versions.stream_current_versions(
            events_df, version_table, StreamConfig(f"{lake.checkpoints}/v", None)
        ).awaitTermination()
        bursts.stream_bursts(
            events_df, burst_tables, StreamConfig(f"{lake.checkpoints}/b", None)
        ).awaitTermination()
        files_after_batch.append(
            read_data_files(version_table.updates.path)
            | read_data_files(burst_tables.runs.path)
        )

    assert files_after_batch[0].items() < files_after_batch[1].items()
    assert (
        version_table.updates.read(spark).count()
        == burst_tables.runs.read(spark).count()
        == 51
    )
    magnitudes = [(1.21,)] * 49 + [(5.0,)]
    assert (
        bag(version_table.read(spark), "magnitude")
        == bag(burst_tables.read_runs(spark), "max_magnitude")
        == magnitudes
    )


@pytest.fixture
def eager_merges(monkeypatch) -> None:
    monkeypatch.setattr("tremorlake.sources.folder.FILES_PER_MERGE", 2)


def max_files_per_partition(path: str) -> int:
    return max(
        Counter(
            file_path.rpartition("/")[0] for file_path in read_data_files(path)
        ).values()
    )


def test_compaction_keeps_only_current_versions_and_net_counts(
    spark, lake, tmp_path, eager_merges
):
    first_batch = [
        feature("a", "2024-01-10", mag=7.0, updated=1),
        feature("b", "2024-01-11", mag=2.0, updated=1),
    ]
    second_batch = [
        feature("a", "2024-01-11", mag=6.0, updated=2),
        feature("b", "2024-01-11", mag=3.0, updated=2),
    ]
    (daily_table, start_query), source_dir = (
        start_daily_magnitude(lake),
        tmp_path / "raw_quakes.parquet",
    )
    table = versions.VersionTable.under(f"{lake.derived}/versions")
    trend = versions.TrendTables.under(lake.derived)
    source_dir.mkdir()
    pq.write_table(
        make_arrow_table(deliveries(first_batch), RAW_QUAKE_SCHEMA),
        source_dir / "0.parquet",
    )
    start_query(Snapshot(spark, str(tmp_path))).awaitTermination()
    pq.write_table(
        make_arrow_table(deliveries(second_batch), RAW_QUAKE_SCHEMA),
        source_dir / "1.parquet",
    )
    with failing(
        FileSystemClient, "move", OSError("stopped"), matching="versions.replaced"
    ):
        with pytest.raises(StreamingQueryException):
            start_query(Snapshot(spark, str(tmp_path))).awaitTermination()
    with pytest.raises(RuntimeError, match="unfinished"):
        table.read(spark)
    start_query(Snapshot(spark, str(tmp_path))).awaitTermination()

    day = parse_utc("2024-01-11").date()
    assert bag(daily_table.read(spark)) == [(day, 2, 4.5, 6.0)]
    assert bag(trend.tallies.read(spark)) == [(day, 3.0, 1), (day, 6.0, 1)]
    assert bag(table.updates.read(spark), "id", "magnitude") == [
        ("a", 6.0),
        ("a", 6.0),
        ("b", 3.0),
    ]
    assert max_files_per_partition(table.updates.path) == 1


def test_compaction_keeps_one_row_per_extended_run(spark, lake, tmp_path, eager_merges):
    tables = bursts.BurstTables.under(lake.derived)
    source_dir = tmp_path / "raw_quakes.parquet"
    source_dir.mkdir()
    for part, hours in enumerate([("10", "12"), ("10", "11")]):
        features = [feature(hour, f"2024-01-10 {hour}:00") for hour in hours]
        pq.write_table(
            make_arrow_table(deliveries(features), RAW_QUAKE_SCHEMA),
            source_dir / f"{part}.parquet",
        )
        bursts.stream_bursts(
            Snapshot(spark, str(tmp_path)).events(True),
            tables,
            available_now_schedule(lake),
        ).awaitTermination()
    merged_run = (parse_utc("2024-01-10 10:00"), parse_utc("2024-01-10 12:00"), 3)
    assert bag(tables.runs.read(spark), "first_time", "last_time", "events") == [
        merged_run
    ]
    assert (
        tables.sightings.read(spark).count(),
        max_files_per_partition(tables.sightings.path),
    ) == (3, 1)


def test_quake_weather_join(spark, lake, feeder, odd_dir):
    table = pairs.pairs_table(f"{lake.derived}/pairs")

    def start_query(source):
        input_streams = source.events(True), source.table("weather_records", True)
        return pairs.stream_pairs(
            *input_streams, table, f"{lake.derived}/state", available_now_schedule(lake)
        )

    feeder.run(start_query, "raw_quakes", "weather_records")
    assert_same_rows(
        table.read(spark).drop("quake_date"),
        run_sql(streams_sql.STREAM_QUAKE_WEATHER_JOIN, odd_dir),
    )


def test_publish_gold(spark, lake, feeder, odd_dir):
    restore(Snapshot(spark, odd_dir), ["gold"], lake)
    feeder.run(
        lambda source: gold.stream_publish(
            source.table("processed_quakes", True),
            lake.gold,
            available_now_schedule(lake),
        ),
        "processed_quakes",
    )
    assert_same_rows(
        lake.gold.read(spark), run_sql(streams_sql.STREAM_PUBLISH_GOLD, odd_dir)
    )


def test_bursts(spark, lake, feeder, odd_dir):
    tables = bursts.BurstTables.under(lake.derived)
    feeder.run(
        lambda source: bursts.stream_bursts(
            source.events(True), tables, available_now_schedule(lake)
        ),
        "raw_quakes",
    )
    assert_same_rows(
        tables.read_bursts(spark), run_sql(streams_sql.STREAM_CELL_BURSTS, odd_dir)
    )


def test_late_event_merges_two_bursts_across_midnight(spark, lake, tmp_path):
    times = [
        "01-10 22:00",
        "01-10 23:00",
        "01-11 01:00",
        "01-11 03:00:00.001",
        "01-11 00:00",
        "01-11 02:00",
    ]
    source_dir = write_snapshot(
        tmp_path,
        {"raw_quakes": deliveries([feature(time, f"2024-{time}") for time in times])},
    )
    tables = bursts.BurstTables.under(lake.derived)
    IncrementalSnapshot(spark, source_dir, tmp_path / "arriving").run(
        lambda source: bursts.stream_bursts(
            source.events(True), tables, available_now_schedule(lake)
        ),
        "raw_quakes",
    )
    assert bag(tables.read_bursts(spark)) == [
        (
            10.46,
            20.12,
            parse_utc("2024-01-10 22:00"),
            parse_utc("2024-01-11 02:00"),
            5,
            1.21,
        )
    ]
    assert tables.read_runs(spark).count() == 2
