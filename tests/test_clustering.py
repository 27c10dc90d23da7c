"""Tests for clustering the gold table by time and pruning partitions by their min/max time bounds."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.support import (
    SimulatedCrash,
    parse_utc,
    bag,
    read_data_files,
    failing,
    make_df,
    layer_row,
    settings,
    spark_work,
)
from tremorlake.functions.times import TimeRange
from tremorlake.plans import publish, reports
from tremorlake.queries.dashboard import dashboard_period_comparison
from tremorlake.schemas import GOLD_SCHEMA
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.tables import CatalogTable, append_gold, read_gold

HOUR_RANGE = TimeRange(parse_utc("2024-01-15 10:00"), parse_utc("2024-01-15 11:00"))
ROWS = [
    layer_row("own"),
    layer_row("misdated", quake_date=date(2020, 2, 2)),
    layer_row("undated", quake_date=None),
    layer_row("untimed", None, quake_date=date(2024, 1, 1)),
    *[layer_row("other", "2024-01-20 10:00")] * 2,
]


def read_ids_in_hour(spark, table_name: str) -> list[str]:
    return [row[0] for row in bag(read_gold(spark, table_name, HOUR_RANGE), "id")]


@pytest.mark.parametrize("is_managed", [False, True])
def test_rows_in_wrong_partition_are_found_before_and_after_clustering_and_appends(
    spark, lake, is_managed
):
    gold = CatalogTable(lake.gold.name) if is_managed else lake.gold
    if is_managed:
        gold.register(spark, make_df(spark, ROWS, GOLD_SCHEMA))
    else:
        append_gold(make_df(spark, ROWS, GOLD_SCHEMA), gold)
    ids_before = read_ids_in_hour(spark, gold.name)
    assert len(publish.cluster_gold(spark, gold)) == 5 and not publish.cluster_gold(
        spark, gold
    )
    assert (
        ids_before
        == read_ids_in_hour(spark, gold.name)
        == ["misdated", "own", "undated"]
    )

    new_rows = [
        layer_row("late", "2024-01-15 11:00"),
        layer_row("stray", quake_date=date(2024, 1, 20)),
    ]
    append_gold(make_df(spark, new_rows, GOLD_SCHEMA), gold)
    assert (
        reports.refresh_dashboard(spark, gold.name, lake.results, HOUR_RANGE)[
            "geomap"
        ].count()
        == 5
    )
    assert publish.cluster_gold(spark, gold) == {date(2024, 1, 15), date(2024, 1, 20)}
    assert bag(gold.read(spark)) == bag(make_df(spark, ROWS + new_rows, GOLD_SCHEMA))


def test_merge_widens_partition_time_bounds(spark, lake):
    append_gold(make_df(spark, ROWS[-1:], GOLD_SCHEMA), lake.gold)
    publish.merge_into_gold(
        make_df(spark, [layer_row("stray", quake_date=date(2024, 1, 20))], GOLD_SCHEMA),
        lake.gold,
    )
    assert read_ids_in_hour(spark, lake.gold.name) == ["stray"]


def test_time_filter_skips_row_groups_and_partitions_despite_int96_session_config(
    spark, lake
):
    epoch_seconds = parse_utc("2024-01-15").timestamp() + col("id") * 7_919 % 80_000
    large_df = spark.range(80_000).select(
        timestamp_seconds(epoch_seconds).alias("quake_time")
    )
    large_df = large_df.withColumn("quake_date", lit(date(2024, 1, 15)))
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        append_gold(
            make_df(spark, ROWS[-1:], GOLD_SCHEMA).unionByName(
                large_df, allowMissingColumns=True
            ),
            lake.gold,
        )
        lake.gold.folder.cluster(spark, rows_per_group=2_000)
    lake.gold.register(spark)
    files = sorted(Path(lake.gold.folder.path).glob("*01-15/*.parquet"))
    times = [
        time
        for file in files
        for time in pq.ParquetFile(file).read()["quake_time"].to_pylist()
    ]
    assert len(times) == 80_000 and times == sorted(times)
    with spark_work(spark) as metrics:
        assert read_gold(spark, lake.gold.name, HOUR_RANGE).count() == 3_601
    assert metrics.rows_read <= 8_000

    for file in Path(lake.gold.folder.path).glob("*/*.parquet"):
        file.write_text("made-up bytes that no reader could open")
    assert read_gold(
        spark,
        lake.gold.name,
        TimeRange(parse_utc("2024-01-15 23:00"), parse_utc("2024-01-20 09:00")),
    ).isEmpty()


@pytest.mark.parametrize("matching", [".replaced", "/rows/", "_time_bounds"])
def test_interrupted_clustering_does_not_lose_or_duplicate_rows(spark, lake, matching):
    append_gold(make_df(spark, ROWS, GOLD_SCHEMA), lake.gold)
    with failing(
        FileSystemClient, "move", SimulatedCrash(), matching=matching
    ), pytest.raises(SimulatedCrash):
        publish.cluster_gold(spark, lake.gold)
    publish.cluster_gold(spark, lake.gold)
    files = read_data_files(lake.gold.folder.path)
    assert bag(lake.gold.read(spark)) == bag(make_df(spark, ROWS, GOLD_SCHEMA))
    assert (
        not publish.cluster_gold(spark, lake.gold)
        and read_data_files(lake.gold.folder.path) == files
    )


def test_unpartitioned_and_partitioned_snapshots_return_same_results(spark, tmp_path):
    for layout, partition_cols in (("flat", []), ("partitioned", ["quake_date"])):
        make_df(spark, ROWS, GOLD_SCHEMA).write.partitionBy(partition_cols).parquet(
            f"{tmp_path}/{layout}/gold_quakes.parquet"
        )
        periods_df = dashboard_period_comparison(
            spark, f"{tmp_path}/{layout}", [HOUR_RANGE]
        )
        assert bag(periods_df, "period", "row_count") == [
            ("current", 3),
            ("previous", 0),
        ]
