"""Tests for the processed layer, its catalog table and its quality audit."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    bag,
    read_data_files,
    events,
    feature,
    make_df,
    layer_row,
    run_sql,
    settings,
    weather_record,
)
from tremorlake.operators import transform
from tremorlake.operators.quality import QualityError
from tremorlake.plans.transform import rebuild_changed_dates, rebuild_processed
from tremorlake.plans.workflow import audit
from tremorlake.queries.transform_sql import TRANSFORM_TO_PROCESSED
from tremorlake.schemas import PROCESSED_SCHEMA, WEATHER_RECORD_SCHEMA
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.tables import processed_table, read_processed, write_processed


def make_daily_inputs(spark, *days: int):
    """Build event and weather DataFrames with one row each per given day of January 2024."""
    features = [
        feature(f"e{index}", f"2024-01-{day} 10:00") for index, day in enumerate(days)
    ]
    records = [
        weather_record(f"k{index}", f"2024-01-{day}T10:00:00")
        for index, day in enumerate(days)
    ]
    return events(spark, features), make_df(spark, records, WEATHER_RECORD_SCHEMA)


def test_joins_events_to_weather_on_cell_and_date(spark, lake):
    quakes_df = events(
        spark,
        [feature("a"), feature("b"), feature("next cell", position=(20.126, 10.456))],
    )
    records = [
        weather_record("k1"),
        weather_record("k2"),
        weather_record("next day", "2024-01-16T00:00:00"),
    ]
    for one_per_event, expected_ids in ((False, "aabb"), (True, "ab")):
        rebuild_processed(
            quakes_df,
            make_df(spark, records, WEATHER_RECORD_SCHEMA),
            lake.processed,
            one_per_event,
        )
        assert bag(
            read_processed(spark, lake.processed), "id", "latitude", "longitude"
        ) == [(i, 10.46, 20.12) for i in expected_ids]


def test_salting_preserves_join_result_and_distributes_skewed_key(spark, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    join_inputs = transform.prepare_quakes_for_join(
        snapshot.events()
    ), transform.prepare_weather_for_join(snapshot.table("weather_records"))
    salted_df = transform.cast_to_processed_schema(
        transform.join_cell_day(*join_inputs, pairs_per_task=2)
    )
    assert_same_rows(salted_df, run_sql(TRANSFORM_TO_PROCESSED, odd_dir))

    quakes_df, weather_df = make_daily_inputs(spark, *[15] * 200)
    join_inputs = transform.prepare_quakes_for_join(
        quakes_df
    ), transform.prepare_weather_for_join(weather_df).hint("merge")
    joined_df = transform.join_cell_day(*join_inputs, pairs_per_task=1000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 200 * 200
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_rebuild_removes_stale_partitions_from_storage_and_catalog(spark, lake):
    for days in ((10, 11), (11, 12), (11, 12)):
        rebuild_processed(*make_daily_inputs(spark, *days), lake.processed)
        files = read_data_files(lake.processed.folder.path)
        lake.processed.register(spark)
        expected = [f"quake_date=2024-01-{day}" for day in days]
        assert sorted(name.partition("/")[0] for name in files) == expected
        assert [
            row.partition
            for row in spark.sql(f"SHOW PARTITIONS {lake.processed.name}").collect()
        ] == expected
        assert (
            lake.processed.read(spark).schema == PROCESSED_SCHEMA
            and lake.processed.read(spark).count() == 2
        )
        assert read_data_files(lake.processed.folder.path) == files


def test_register_rejects_same_table_name_at_different_location(spark, lake, tmp_path):
    table = processed_table(lake.processed.name, str(tmp_path / "it's a 100% odd path"))
    write_processed(make_df(spark, [layer_row()], PROCESSED_SCHEMA), table)
    for _ in range(2):
        table.register(spark)
    assert table.read(spark).count() == 1
    with pytest.raises(ValueError, match="already registered"):
        lake.processed.register(spark)


def test_rejects_invalid_table_name():
    with pytest.raises(ValueError):
        processed_table("x; DROP TABLE y", "/somewhere")


def test_late_data_rewrites_only_affected_partitions(spark, lake):
    path = lake.processed.folder.path
    rebuild_processed(*make_daily_inputs(spark, 10, 11), lake.processed)
    unaffected_files = read_data_files(f"{path}/quake_date=2024-01-10")
    changes_df = rebuild_changed_dates(
        *make_daily_inputs(spark, 10, 11, 11, 12), lake.processed
    )
    assert bag(changes_df) == [
        (date(2024, 1, 10), 1, 1, False),
        (date(2024, 1, 11), 1, 4, True),
        (date(2024, 1, 12), 0, 1, True),
    ]
    assert read_data_files(f"{path}/quake_date=2024-01-10") == unaffected_files

    files = read_data_files(path)
    assert not any(
        row.rewritten
        for row in rebuild_changed_dates(
            *make_daily_inputs(spark, 10, 11, 11, 12), lake.processed
        ).collect()
    )
    assert read_data_files(path) == files


def test_incremental_updates_match_full_rebuild(spark, lake, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    quakes_df = snapshot.events()
    weather_df = snapshot.table("weather_records")
    rebuild_changed_dates(
        quakes_df.filter("delivery_id < 5000"),
        weather_df.filter("temperature_2m > 0"),
        lake.processed,
    )
    rebuild_changed_dates(quakes_df, weather_df, lake.processed)
    assert_same_rows(
        read_processed(spark, lake.processed), run_sql(TRANSFORM_TO_PROCESSED, odd_dir)
    )


def test_audit_reports_findings_and_raises_when_strict_or_column_missing(spark, lake):
    rows = [
        layer_row(None),
        layer_row("", latitude=float("nan")),
        *[layer_row("a")] * 3,
    ]
    write_processed(
        make_df(spark, rows, PROCESSED_SCHEMA).withColumn("magnitude", lit(1)),
        lake.processed,
    )
    processed_df = read_processed(spark, lake.processed)
    findings = {
        (check.check_name, check.subject): check.value
        for check in audit(processed_df)
        if check.value
    }
    assert findings == {
        ("nulls", "id"): 1,
        ("duplicate_groups", "id,quake_time"): 1,
        ("type", "magnitude"): 1,
        ("row_count", "*"): 5,
    }
    with pytest.raises(QualityError, match="type of magnitude"):
        audit(processed_df, strict=True)
    with pytest.raises(QualityError, match="missing columns: temperature_2m"):
        audit(processed_df.drop("temperature_2m"))


def test_read_processed_raises_when_layer_is_missing(spark, lake):
    with pytest.raises(FileNotFoundError):
        read_processed(spark, lake.processed)


def test_updated_weather_reading_rewrites_its_partition(spark, lake):
    quakes_df, weather_df = make_daily_inputs(spark, 10, 11)
    rebuild_processed(quakes_df, weather_df, lake.processed)
    new_temperature = when(col("quake_time").startswith("2024-01-11"), 25.0).otherwise(
        col("temperature_2m")
    )
    changes_df = rebuild_changed_dates(
        quakes_df,
        weather_df.withColumn("temperature_2m", new_temperature),
        lake.processed,
    )
    assert bag(changes_df) == [
        (date(2024, 1, 10), 1, 1, False),
        (date(2024, 1, 11), 1, 1, True),
    ]
    assert lake.processed.folder.read(spark).filter("temperature_2m = 25").count() == 1
