"""Tests for incremental updates to the processed layer."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    bag,
    read_data_files,
    events,
    failing,
    feature,
    make_df,
    lines,
    run_sql,
    weather_record,
)
from tremorlake.plans.arrivals import process_incremental_batch, process_new_files
from tremorlake.queries.transform_sql import TRANSFORM_TO_PROCESSED
from tremorlake.schemas import WEATHER_RECORD_SCHEMA
from tremorlake.sources.folder import FileTable
from tremorlake.sources.landing import write_landing
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.weather_store import (
    read_weather,
    read_weather_for_dates,
    write_weather,
)


def make_weather_records(spark, *days: int):
    rows = [
        weather_record(f"r_2024-01-{day}T10-00-00", f"2024-01-{day}T10:00:00")
        for day in days
    ]
    return make_df(spark, rows, WEATHER_RECORD_SCHEMA)


def corrupt_files(directory: str) -> None:
    """Overwrite the data files with invalid bytes so that any job reading them fails or finds no records."""
    for name, content in read_data_files(directory).items():
        Path(directory, name).write_bytes(b"?" * len(content))


def test_incremental_batches_with_retry_match_full_rebuild(spark, lake, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    quakes_df = snapshot.events()
    weather_df = snapshot.table("weather_records")
    is_early_quake = F.hash("delivery_id") > 0
    is_early_weather = F.hash("enrichment_key") > 0
    process_incremental_batch(
        quakes_df.filter(is_early_quake),
        weather_df.filter(is_early_weather),
        lake,
        "first",
    )
    with failing(FileTable, "overwrite_dates", OSError("stopped")), pytest.raises(
        OSError
    ):
        process_incremental_batch(
            quakes_df.filter(~is_early_quake),
            weather_df.filter(~is_early_weather),
            lake,
            "second",
        )
    process_incremental_batch(
        quakes_df.filter(~is_early_quake),
        weather_df.filter(~is_early_weather),
        lake,
        "second",
    )
    assert_same_rows(
        lake.processed.folder.read(spark), run_sql(TRANSFORM_TO_PROCESSED, odd_dir)
    )


def test_unaffected_partitions_are_not_read(spark, lake):
    first_batch = [feature("a", "2024-01-10 10:00"), feature("b", "2024-01-11 10:00")]
    process_incremental_batch(
        events(spark, first_batch), make_weather_records(spark, 10, 11), lake, "first"
    )
    for table_path in (lake.processed.folder.path, f"{lake.derived}/standardized"):
        corrupt_files(f"{table_path}/quake_date=2024-01-10")
    changes_df = process_incremental_batch(
        events(spark, [feature("c", "2024-01-11 12:00")]),
        make_weather_records(spark),
        lake,
        "second",
    )
    assert bag(changes_df) == [(date(2024, 1, 11), 1, 2, True)]


def test_files_are_parsed_once_and_refreshed_weather_replaces_old_values(spark, lake):
    write_landing(
        lines(
            spark, [feature("a", "2024-01-10 10:00"), feature("b", "2024-01-11 10:00")]
        ),
        lake.landing,
    )
    process_new_files(spark, lake)
    assert lake.processed.folder.read(spark).count() == 0

    corrupt_files(lake.landing)
    write_weather(make_weather_records(spark, 10, 11), lake.weather)
    write_landing(lines(spark, [feature("c", "2024-01-11 12:00")]), lake.landing)
    with failing(FileTable, "overwrite_dates", OSError("stopped")), pytest.raises(
        StreamingQueryException
    ):
        process_new_files(spark, lake)
    process_new_files(spark, lake)
    assert bag(lake.processed.folder.read(spark), "id", "temperature_2m") == [
        ("a", 1.0),
        ("b", 1.0),
        ("c", 1.0),
    ]

    unaffected_files = read_data_files(
        f"{lake.processed.folder.path}/quake_date=2024-01-10"
    )
    new_temperature = when(col("quake_time").startswith("2024-01-11"), 25.0).otherwise(
        col("temperature_2m")
    )
    lake.weather.rewrite(
        read_weather(spark, lake.weather).withColumn("temperature_2m", new_temperature)
    )
    process_new_files(spark, lake)
    assert bag(lake.processed.folder.read(spark), "id", "temperature_2m") == [
        ("a", 1.0),
        ("b", 25.0),
        ("c", 25.0),
    ]
    assert (
        read_data_files(f"{lake.processed.folder.path}/quake_date=2024-01-10")
        == unaffected_files
    )


def test_read_weather_for_dates_skips_other_dates_and_finds_records_with_mismatched_key_date(
    spark, lake
):
    mismatched_df = make_df(
        spark,
        [weather_record("odd_2024-01-12T10-00-00", "2024-01-11T09:00:00")],
        WEATHER_RECORD_SCHEMA,
    )
    write_weather(
        make_weather_records(spark, 10, 11, 12).union(mismatched_df), lake.weather
    )
    result_df = read_weather_for_dates(spark, lake.weather, [date(2024, 1, 11), None])
    assert bag(result_df, "enrichment_key") == [
        ("odd_2024-01-12T10-00-00",),
        ("r_2024-01-11T10-00-00",),
    ]
    assert read_weather(spark, lake.weather, mismatched_df).count() == 2
    assert (
        read_weather(spark, lake.weather, make_weather_records(spark, 10)).count() == 1
    )
