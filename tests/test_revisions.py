"""Tests for incrementally syncing event revisions to the gold table and for streaming into it."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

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
    lines,
    spark_work,
    weather_record,
)
from tremorlake.operators.ingest import extract_event_fields
from tremorlake.plans.revisions import GoldSync
from tremorlake.schemas import (
    RAW_QUAKE_SCHEMA,
    STORED_WEATHER_RECORD_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
)
from tremorlake.sources.landing import read_landing_stream, write_landing
from tremorlake.sources.swaps import FileReplacements
from tremorlake.sources.weather_service import RecordedWeatherService
from tremorlake.sources.weather_store import read_weather
from tremorlake.streaming import workflow
from tremorlake.streaming.batches import StreamConfig

FIRST_RUN = parse_utc("2024-01-20")
SECOND_RUN = parse_utc("2024-01-25")
EARLY = parse_utc("2024-01-19")
LATE = parse_utc("2024-01-21")


def history(spark):
    deliveries = [
        (EARLY, feature("moved", "2024-01-15 10:00:00", updated=1)),
        (EARLY, feature("withdrawn", "2024-01-15 10:00:00", updated=1)),
        (EARLY, feature("steady", "2024-01-14 10:00:00", updated=2)),
        (EARLY, feature("waiting", "2024-01-16 10:00:00", updated=1)),
        (LATE, feature("moved", "2024-01-16 10:00:00", updated=2)),
        (LATE, feature("withdrawn", "2024-01-15 10:00:00", position=None, updated=2)),
        (LATE, feature("steady", "2024-01-15 10:00:00", updated=1)),
    ]
    raw = [
        {"delivery_id": n, "arrived_at": arrived_at, **event}
        for n, (arrived_at, event) in enumerate(deliveries)
    ]
    write_times = ((14, EARLY), (15, EARLY), (16, LATE))
    records = [
        weather_record(str(day), f"2024-01-{day}T09:00:00", written_at=written_at)
        for day, written_at in write_times
    ]
    return extract_event_fields(make_df(spark, raw, RAW_QUAKE_SCHEMA)), make_df(
        spark, records, STORED_WEATHER_RECORD_SCHEMA
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(GoldSync, "_apply"), (FileReplacements, "_moves_out")]
)
def test_sync_applies_updates_and_deletes_exactly_once_after_crash(
    spark, lake, owner, step
):
    sync = GoldSync(lake.gold, lake.derived)
    inputs = history(spark)
    sync.run(*inputs, FIRST_RUN)
    unaffected_files = read_data_files(f"{lake.gold.folder.path}/quake_date=2024-01-14")
    with failing(owner, step, SimulatedCrash()), pytest.raises(SimulatedCrash):
        sync.run(*inputs, SECOND_RUN)
    for _ in range(2):
        sync.run(*inputs, SECOND_RUN)

    day_by_id = {
        event_id: quake_date.day
        for event_id, quake_date in bag(lake.gold.read(spark), "id", "quake_date")
    }
    assert (
        day_by_id == {"moved": 16, "steady": 14, "waiting": 16}
        and lake.gold.read(spark).count() == 3
    )
    assert bag(sync.log.read(spark), "run", "change", "id") == [
        *[(1, "insert", event_id) for event_id in ("moved", "steady", "withdrawn")],
        (2, "delete", "withdrawn"),
        (2, "insert", "waiting"),
        (2, "update", "moved"),
    ]
    assert (
        read_data_files(f"{lake.gold.folder.path}/quake_date=2024-01-14")
        == unaffected_files
    )


def test_sync_reads_only_affected_buckets(spark, lake):
    events_df, weather_df = history(spark)
    filler_df = events_df.filter("delivery_id = 2").withColumn(
        "id", explode(sequence(lit(1), lit(200_000)))
    )
    events_df = events_df.union(filler_df.withColumn("id", col("id").cast("string")))
    sync = GoldSync(lake.gold, lake.derived)
    inputs = events_df.filter("delivery_id < 5"), weather_df.filter(
        "enrichment_key != '14'"
    )
    sync.run(*inputs, FIRST_RUN)
    with spark_work(spark) as metrics:
        sync.run(*inputs, SECOND_RUN)
    assert metrics.rows_read < 150_000 and lake.gold.read(spark).count() == 3


def test_new_weather_record_joins_earlier_events_exactly_once_after_crash(spark, lake):
    service = RecordedWeatherService(
        make_df(
            spark,
            [make_archive_response(hourly(["2024-01-15T10:00"], [7.5]))],
            WEATHER_RESPONSE_SCHEMA,
        )
    )
    # The first event's weather lookup fails. The next batch has a duplicated event in the same cell and a malformed line.
    write_landing(
        lines(spark, [feature("unanswered", position=(20.121, 10.456))]), lake.landing
    )
    write_landing(
        lines(spark, [feature("answered"), feature("answered"), "{broken"]),
        lake.landing,
    )

    def run_stream():
        landing_df = read_landing_stream(spark, lake.landing, batch_bytes=1)
        config = StreamConfig(lake.checkpoints, None)
        workflow.stream_to_gold(
            landing_df, lambda _: service, lake, config, NOW.date
        ).awaitTermination()

    with failing(workflow, "append_gold", OSError("stopped"), call=2), pytest.raises(
        Exception, match="stopped"
    ):
        run_stream()
    run_stream()
    assert bag(lake.gold.read(spark), "id") == [
        ("answered",),
        ("answered",),
        ("unanswered",),
    ]
    assert read_weather(spark, lake.weather).count() == 1
    assert bag(spark.read.parquet(f"{lake.quarantine}/enrichment"), "outcome") == [
        ("lookup_failed",),
        ("malformed",),
    ]
