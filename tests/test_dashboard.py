"""Tests for dashboard panels, result exports, approximate aggregations and sampling."""

import csv
import io
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    NOW,
    assert_same_rows,
    parse_utc,
    bag,
    read_data_files,
    executed_plan,
    make_df,
    layer_row,
    tuples,
)
from tremorlake.functions.times import TimeRange, lookback_bounds
from tremorlake.operators import dashboard, maps, statistics
from tremorlake.plans import reports
from tremorlake.queries import dashboard as queries
from tremorlake.schemas import GOLD_SCHEMA, MEASURES
from tremorlake.sources.results import export_result
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.tables import append_gold, read_gold

JANUARY_RANGE = lookback_bounds(NOW)


def gold(spark, rows):
    return make_df(spark, rows, GOLD_SCHEMA)


def test_default_time_range_is_last_30_days(spark):
    now = datetime.now(UTC)
    rows = [
        layer_row(time=None, quake_time=now - timedelta(days=days), magnitude=days)
        for days in (-1.0, 0.1, 29.9, 30.1)
    ]
    assert bag(dashboard.event_geomap(gold(spark, rows)), "magnitude") == [
        (0.1,),
        (29.9,),
    ]


def test_magnitude_distribution_groups_before_rounding_unless_binned(spark):
    df = gold(spark, [layer_row(magnitude=value) for value in (None, 1.24, 1.21, 1.24)])
    label = Decimal("1.2")
    assert tuples(dashboard.magnitude_distribution(df, JANUARY_RANGE)) == [
        (label, 1),
        (label, 2),
        (None, 1),
    ]
    assert tuples(dashboard.magnitude_distribution(df, JANUARY_RANGE, binned=True)) == [
        (label, 3),
        (None, 1),
    ]


def test_time_range_reads_only_matching_and_null_date_partitions(spark, lake):
    rows = [layer_row(str(day), f"2024-01-{day} 00:00:00") for day in range(10, 20)] + [
        layer_row("undated", quake_date=None)
    ]
    append_gold(gold(spark, rows), lake.gold)
    result_df = read_gold(
        spark,
        lake.gold.name,
        TimeRange(parse_utc("2024-01-14"), parse_utc("2024-01-16")),
    ).select("id")
    assert bag(result_df) == [("14",), ("15",), ("16",), ("undated",)]
    plan = executed_plan(result_df)
    assert (
        "(4 paths)" in plan
        and "ReadSchema: struct<id:string,quake_time:timestamp>" in plan
    )


@pytest.mark.parametrize("format", ["csv", "json"])
def test_refresh_writes_each_panel_to_new_directory(spark, lake, format):
    for run_number in (1, 2):
        append_gold(gold(spark, [layer_row(magnitude=run_number + 0.25)]), lake.gold)
        panels = reports.refresh_dashboard(
            spark, lake.gold.name, lake.results, JANUARY_RANGE, format
        )
        for panel, query in reports.PANELS.items():
            assert_same_rows(panels[panel], query(lake.gold.read(spark), JANUARY_RANGE))
    output_dirs = {tuple(name.split("/")[:2]) for name in read_data_files(lake.results)}
    assert sorted(panel for _, panel in output_dirs) == sorted([*reports.PANELS] * 2)


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_result(spark.range(1), str(tmp_path))
    assert read_data_files(str(tmp_path)) == {"notes.txt": b"keep"}


def test_csv_export_is_readable_by_standard_parser(spark, lake):
    # Synthetic strings covering CSV quoting and escaping edge cases.
    strings = [
        "a,b",
        'say "hi"',
        "back\\slash\\",
        "two\r\nlines",
        " padded ",
        "Z\u00e9\U0001f30b",
        "\\N",
        "#",
        "\x00",
        "",
        None,
    ]
    rows = [
        layer_row(
            text,
            location=text,
            magnitude=0.1 + 0.2,
            weather_time=parse_utc("2024-01-15 10:00:00.000001"),
        )
        for text in strings
    ]
    append_gold(gold(spark, rows), lake.gold)
    assert bag(
        reports.export_gold(spark, lake.gold.name, lake.results, JANUARY_RANGE)
    ) == bag(gold(spark, rows))
    files = (
        io.StringIO(content.decode("utf-8"), newline="")
        for content in read_data_files(lake.results).values()
    )
    assert sorted(
        row["location"] for file in files for row in csv.DictReader(file)
    ) == sorted(text or "" for text in strings)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_event_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ids_by_period = defaultdict(list)
    for event_id, time in tuples(
        Snapshot(spark, data_dir).table("gold_quakes").filter("quake_time IS NOT NULL"),
        "id",
        "quake_time",
    ):
        for period in (
            ("day", f"{time:%Y-%m-%d}"),
            ("month", f"{time:%Y-%m}"),
            ("all", "all"),
        ):
            ids_by_period[period].append(event_id)
    estimates = queries.approx_daily_event_counts(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(ids_by_period)
    for level, period, row_count, estimate in estimates:
        exact_count = len(set(ids_by_period[level, period]) - {None})
        assert row_count == len(ids_by_period[level, period]) and abs(
            estimate - exact_count
        ) <= max(2, 0.05 * exact_count)


def test_stored_sketches_estimate_distinct_events_for_date_range(spark, tmp_path):
    rows = [
        layer_row(f"e{day * 5000 + i}", f"2024-01-1{day}")
        for day in range(4)
        for i in range(20_000)
    ]
    sketches_df = reports.write_event_sketches(
        gold(spark, rows), str(tmp_path / "sketches")
    )
    row_count, estimate = statistics.estimate_events_between(
        sketches_df, date(2024, 1, 11), date(2024, 1, 12)
    ).first()
    assert row_count == 40_000 and estimate == pytest.approx(25_000, rel=0.03)


def test_approx_quantile_rank_error_is_within_one_percent(spark, odd_dir):
    rng = Random(1)
    high_volume_rows = [
        layer_row(time="2023-06-01", magnitude=rng.expovariate(1), wind_speed_10m=None)
        for _ in range(30_000)
    ]
    df = (
        Snapshot(spark, odd_dir)
        .table("gold_quakes")
        .union(gold(spark, high_volume_rows).repartition(5))
    )
    columns = ("magnitude", *MEASURES)
    values_by_group = defaultdict(list)
    for time, *values in tuples(
        df.filter("quake_time IS NOT NULL"), "quake_time", *columns
    ):
        for column, value in zip(columns, values, strict=True):
            if value is not None:
                values_by_group[time.date(), column].append(value)
    estimates = bag(statistics.approx_quantiles(df))
    assert [row[:3] for row in estimates] == [
        (*key, percentile)
        for key in sorted(values_by_group)
        for percentile in statistics.PERCENTILES
    ]
    for day, column, percentile, count, estimate in estimates:
        values = values_by_group[day, column]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 1) / 100 * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 1) / 100 * count - 1
        )


def test_stratified_sample_keeps_sparse_cells_and_samples_distinct_markers_uniformly(
    spark,
):
    dense_rows = [layer_row(magnitude=float(i)) for i in range(200)]
    other_rows = [
        layer_row(latitude=-0.01, magnitude=None),
        layer_row(latitude=91.0),
        layer_row(time="2023-01-01"),
    ]
    df = gold(spark, dense_rows + dense_rows[:100] * 9 + other_rows * 2)
    sample = bag(maps.stratified_sample(df, JANUARY_RANGE))
    assert sample[0] == (
        -1,
        2,
        -0.01,
        20.12,
        None,
        parse_utc("2024-01-15 10:00"),
        1,
        1.0,
    )
    assert len(set(sample[1:])) == len(sample) - 1 == 50
    assert {(*row[:2], *row[-2:]) for row in sample[1:]} == {(1, 2, 200, 4.0)}
    assert bag(maps.stratified_sample(df.repartition(3), JANUARY_RANGE)) == sample

    sample_counts = Counter()
    for seed in range(10):
        sample_counts.update(
            row.magnitude < 100
            for row in maps.stratified_sample(df, JANUARY_RANGE, seed=seed)
            .filter("y = 1")
            .collect()
        )
    assert sample_counts[True] == pytest.approx(sample_counts[False], rel=0.3)


@pytest.mark.parametrize(
    "panel",
    [
        queries.event_geomap,
        queries.avg_magnitude_over_time,
        queries.magnitude_distribution,
        queries.temperature_vs_magnitude,
    ],
)
def test_panel_queries_prune_snapshot_date_partitions(spark, tmp_path, panel):
    df = make_df(
        spark,
        [layer_row("in", temperature_2m=1.0), layer_row("out", "2023-06-01 10:00:00")],
        GOLD_SCHEMA,
    )
    df.write.partitionBy("quake_date").parquet(str(tmp_path / "gold_quakes.parquet"))
    result_df = panel(spark, str(tmp_path))
    assert (
        result_df.count() == 1
        and "PartitionFilters: [(((quake_date" in executed_plan(result_df)
    )


def test_compare_periods_uses_adjacent_non_overlapping_ranges_and_includes_empty_periods(
    spark,
):
    times = [
        "2024-01-29 00:00:00",
        "2024-01-30 00:00:00",
        "2024-01-30 00:00:00",
        "2024-01-31 00:00:00",
        None,
    ]
    gold_df = make_df(spark, [layer_row("a", time) for time in times], GOLD_SCHEMA)
    columns = "days", "period", "row_count", "event_count"
    assert bag(
        dashboard.compare_periods(gold_df, lookback_bounds(NOW, 1)), *columns
    ) == [
        (1, "current", 3, 2),
        (1, "previous", 1, 1),
    ]
    assert bag(dashboard.compare_periods(gold_df, lookback_bounds(NOW, 2)), *columns)[
        1
    ] == (2, "previous", 0, 0)
