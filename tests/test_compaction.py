"""Tests for small-file compaction of the raw layer and weather store, and for streams that read the raw layer."""

import json
import math
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    NOW,
    TODAY,
    SimulatedCrash,
    make_archive_response,
    bag,
    read_data_files,
    failing,
    feature,
    make_df,
    hourly,
    lines,
    settings,
    weather_record,
)
from tremorlake.operators.ingest import parse_event_lines
from tremorlake.plans import compaction
from tremorlake.plans.compaction import compact_landing, compact_weather_files
from tremorlake.queries.ingest import compact_landing_files
from tremorlake.schemas import WEATHER_RECORD_SCHEMA, WEATHER_RESPONSE_SCHEMA
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.key_index import KeyIndex
from tremorlake.sources.landing import (
    read_landing_stream,
    read_landed_batch,
    read_landing,
    write_landing,
)
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.weather_service import RecordedWeatherService
from tremorlake.sources.weather_store import read_done_keys, read_weather
from tremorlake.streaming.batches import StreamConfig, start_foreach_batch
from tremorlake.streaming.enrichment import stream_enrichment

SMALL_BATCH_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def put(directory: str, name: str, *raw_lines: str) -> None:
    Path(directory, name).parent.mkdir(parents=True, exist_ok=True)
    Path(directory, name).write_text("".join(f"{line}\n" for line in raw_lines))


def landed(spark, lake) -> list[str]:
    return [
        row.line
        for row in read_landing(spark, lake.landing).orderBy("delivery_id").collect()
    ]


@pytest.mark.parametrize(
    ("data", "target"), [("sample_dir", 50_000), ("odd_dir", 3_000)]
)
def test_compaction_preserves_line_order_and_respects_target_file_size(
    spark, request, data, target
):
    data_dir = request.getfixturevalue(data)
    expected = defaultdict(list)
    line_sizes = defaultdict(lambda: defaultdict(list))
    for _, arrived_at, line in bag(
        Snapshot(spark, data_dir).lines(), "delivery_id", "arrived_at", "line"
    ):
        expected[arrived_at.date()].append(line)
    actual = bag(compact_landing_files(spark, data_dir, target))
    assert [(day, position, line) for day, position, _, line in actual] == [
        (day, *indexed_line)
        for day in sorted(expected)
        for indexed_line in enumerate(expected[day])
    ]
    for day, _, file_index, line in actual:
        line_sizes[day][file_index].append(len(line.encode()) + 1)
    for sizes_by_file in line_sizes.values():
        assert list(sizes_by_file) == list(range(len(sizes_by_file))) and all(
            sum(sizes[:-1]) < target for sizes in sizes_by_file.values()
        )
        assert len(sizes_by_file) <= 1 + sum(map(sum, sizes_by_file.values())) / target
    assert max(map(len, line_sizes.values())) > 2


def test_compaction_merges_external_files_in_path_order_and_is_incremental(spark, lake):
    # Synthetic lines containing the characters most likely to be lost in a text file round trip.
    raw_lines = [
        "",
        " padded\t",
        "é \x00",
        *(f"line {i * 7919 % 1000}" for i in range(300)),
    ]
    put(lake.landing, "2024/01/31/00/odd [name]*%", *raw_lines[:200])
    put(lake.landing, "2024/01/31/01/empty")
    put(lake.landing, "2024/01/31/23/last", *raw_lines[200:])
    write_landing(lines(spark, ["yesterday"], NOW - timedelta(days=1)), lake.landing)
    with settings(spark, SMALL_BATCH_CONF):
        assert compact_landing(spark, lake.landing, 1_200) == 3
    compacted_files = read_data_files(lake.landing)
    assert (
        landed(spark, lake) == ["yesterday", *raw_lines] and len(compacted_files) == 4
    )
    assert (
        compact_landing(spark, lake.landing, 1_200) == 0
        and read_data_files(lake.landing) == compacted_files
    )

    write_landing(lines(spark, ["﻿mark"]), lake.landing, "late")
    assert compact_landing(spark, lake.landing, 1_200, [TODAY]) == 2
    assert landed(spark, lake) == ["yesterday", *raw_lines, "﻿mark"]
    assert ("﻿mark",) in bag(read_landed_batch(spark, lake.landing, "late"), "line")


@pytest.mark.parametrize(
    ("method", "matching"),
    [("write_note", "plan"), ("move", ".replaced"), ("move", "/rows/")],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_lines(
    spark, lake, method, matching
):
    for i in range(3):
        put(lake.landing, f"2024/01/31/{i}.json", str(i))
    with failing(
        FileSystemClient, method, SimulatedCrash(), matching=matching
    ), pytest.raises(SimulatedCrash):
        compact_landing(spark, lake.landing)
    compact_landing(spark, lake.landing)
    assert list(read_data_files(lake.landing).values()) == [b"0\n1\n2\n"]


def test_compaction_leaves_concurrently_written_files_unchanged(
    spark, lake, monkeypatch
):
    for line in "ab":
        write_landing(lines(spark, [line]), lake.landing)
    original_write = compaction._write_merged
    late_df = lines(spark, ["c"])
    monkeypatch.setattr(
        compaction,
        "_write_merged",
        lambda *args: original_write(*args) or write_landing(late_df, lake.landing),
    )
    compact_landing(spark, lake.landing)
    assert [
        content for _, content in sorted(read_data_files(lake.landing).items())
    ] == [b"a\nb\n", b"c\n"]


def test_streams_read_each_line_exactly_once_regardless_of_offset_at_compaction(
    spark, lake
):
    rows_by_stream = defaultdict(list)

    def run_stream(name: str) -> None:
        config = StreamConfig(f"{lake.checkpoints}/{name}", None)
        stream_df = read_landing_stream(
            spark, lake.landing, checkpoint=config.checkpoint
        ).select("line")
        start_foreach_batch(
            stream_df,
            lambda batch_df, _: rows_by_stream[name].extend(bag(batch_df)),
            config,
        ).awaitTermination()

    for line in "ab":
        put(lake.landing, f"2024/01/31/{line} file", line)
    run_stream("early")
    put(lake.landing, "2024/01/31/c file", "c")
    assert compact_landing(spark, lake.landing) == 2
    for name in ("early", "late"):
        run_stream(name)
    assert compact_landing(spark, lake.landing) == 2
    run_stream("late")
    assert rows_by_stream == dict.fromkeys(["early", "late"], [("a",), ("b",), ("c",)])


def test_stream_deduplication_keeps_first_delivery_in_file_regardless_of_content(
    spark, lake
):
    deliveries = [
        feature(event_id, f"2024-01-15 10:59:59.{digit}")
        for event_id in "abcdefgh"
        for digit in (5, 9, 1)
    ]
    put(lake.landing, "2024/01/31/one", *map(json.dumps, deliveries))
    service = RecordedWeatherService(
        make_df(
            spark,
            [make_archive_response(hourly(["2024-01-15T10:00"]))],
            WEATHER_RESPONSE_SCHEMA,
        )
    )
    with settings(
        spark, SMALL_BATCH_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        events_df = parse_event_lines(read_landing_stream(spark, lake.landing))
        config = StreamConfig(lake.checkpoints, None)
        stream_enrichment(
            events_df, lambda _: service, lake.weather, config, NOW.date
        ).awaitTermination()
    assert (
        bag(read_weather(spark, lake.weather), "quake_time")
        == [("2024-01-15T10:59:59.500000",)] * 8
    )


def test_weather_compaction_reduces_file_count_and_preserves_records(spark, lake):
    store = lake.weather
    null_key_record = weather_record(None) | {
        "unforeseen": [1],
        "wind_speed_10m": math.inf,
    }
    for i in range(100):
        day = f"2024-01-{15 + i % 2}"
        line = json.dumps(weather_record(f"{i}_{day}T10-00-00", f"{day}T10:00:00"))
        put(store.path, f"day-{day}-part-{i}.c000.json", line)
    for key, line in {
        "x+y %_2024-01-15T10-59-59": json.dumps(null_key_record),
        "odd": " { } ",
        "cut": '{"lat',
    }.items():
        put(store.path, f"{key}.json", line)
    rows_before = bag(read_weather(spark, store), *WEATHER_RECORD_SCHEMA.names)
    keys_before = bag(read_done_keys(spark, store))

    assert compact_weather_files(spark, store, 6_000) == 103
    files = read_data_files(store.path)
    assert len(files) == 5 and any(
        b'"unforeseen": [1]' in content for content in files.values()
    )
    assert bag(read_weather(spark, store), *WEATHER_RECORD_SCHEMA.names) == rows_before
    assert (
        KeyIndex(spark, store.path).is_current()
        and bag(read_done_keys(spark, store)) == keys_before
    )
    assert (
        compact_weather_files(spark, store, 6_000) == 0
        and read_data_files(store.path) == files
    )
