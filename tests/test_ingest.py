"""Tests for feed ingestion, the raw layer and event line parsing."""

import json
import logging
from datetime import datetime, timedelta
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql.functions import concat, lit, repeat

from tests.support import (
    NOW,
    TODAY,
    assert_same_rows,
    parse_utc,
    bag,
    read_data_files,
    feature,
    make_df,
    lines,
    ms,
    settings,
    tuples,
)
from tremorlake.functions.times import DAY, TimeRange
from tremorlake.operators.ingest import (
    explode_features,
    extract_event_fields,
    format_event_lines,
    ingest_summary,
    parse_event_lines,
)
from tremorlake.operators.monitoring import schema_audit
from tremorlake.plans import ingest
from tremorlake.queries.ingest import ingest_feed_to_landing
from tremorlake.schemas import FEED_RESPONSE_SCHEMA, LONG, TEXT, record
from tremorlake.sources import http
from tremorlake.sources.feed import FeedError, HttpFeed, RecordedFeed, read_event_feed
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.landing import (
    read_landing,
    read_latest_landing,
    read_raw_events,
    write_landing,
)
from tremorlake.sources.snapshot import Snapshot

RANGE = TimeRange(parse_utc("2024-01-01"), parse_utc("2024-01-03 12:00"))
FEED_TIMES = [
    "2023-12-31 23:59:59.999",
    "2024-01-01",
    "2024-01-02",
    "2024-01-03",
    "2024-01-03 12:00",
    "2024-01-03 12:00:00.001",
]
FEED = [feature(time, time) for time in FEED_TIMES]


def expected_features(response) -> list:
    try:
        features = json.loads(response.body)["features"]
    except (TypeError, ValueError, KeyError):
        return []
    return (
        features if response.http_status == 200 and isinstance(features, list) else []
    )


def member(value, path: list[str], expected_type: type):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is expected_type else None


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_landing_preserves_json_value_of_every_element(spark, request, data):
    data_dir = request.getfixturevalue(data)
    responses_df = Snapshot(spark, data_dir).table("feed_responses")
    fetch_dates = {
        fetch_id: fetched_at.date()
        for fetch_id, fetched_at in tuples(responses_df, "fetch_id", "fetched_at")
    }
    expected = {
        (row.fetch_id, position): (
            fetch_dates[row.fetch_id],
            member(item, ["id"], str),
            member(item, ["properties", "time"], int),
            item,
        )
        for row in responses_df.collect()
        for position, item in enumerate(expected_features(row))
    }
    landed_rows = tuples(ingest_feed_to_landing(spark, data_dir))
    assert len(landed_rows) == len(expected)
    assert {
        row[:2]: (*row[2:-1], json.loads(row[-1])) for row in landed_rows
    } == expected
    assert not any("\n" in row[-1] or "\r" in row[-1] for row in landed_rows)


def test_landing_appends_to_arrival_date_partitions_and_logs_counts(
    spark, lake, caplog
):
    bodies = [
        json.dumps({"features": [feature("a"), None]}, indent=2),
        '{"features": []}',
        '{"features": [{',
        "busy",
    ]
    rows = [
        {"fetch_id": i, "fetched_at": NOW - i * DAY, "http_status": 200, "body": body}
        for i, body in enumerate([*bodies, bodies[0]])
    ]
    with caplog.at_level(logging.INFO, "tremorlake"):
        fetch_result = ingest.extract_response_features(
            make_df(spark, rows, FEED_RESPONSE_SCHEMA)
        )
        ingest.land_features(fetch_result, lake, "first")
    assert (
        fetch_result.feature_count,
        fetch_result.empty_responses,
        fetch_result.failed_responses,
    ) == (4, 1, 2)
    assert (
        "2 feed responses failed" in caplog.text and "landed 4 features" in caplog.text
    )
    initial_files = read_data_files(lake.landing)
    assert {name[:10] for name in initial_files} == {"2024/01/31", "2024/01/27"}
    assert [
        json.loads(line)
        for name in sorted(initial_files)
        for line in initial_files[name].splitlines()
    ] == [feature("a"), None] * 2

    ingest.land_features(fetch_result, lake, "first")
    assert (
        read_data_files(lake.landing) == initial_files
        and "nothing was added" in caplog.text
    )
    ingest.land_features(fetch_result, lake, "second")
    assert initial_files.items() < read_data_files(lake.landing).items()


def test_landing_preserves_delivery_order_and_exact_text(spark, lake):
    # Synthetic lines with the characters most likely to be lost in a text file round trip.
    raw_lines = [
        "\ufeffmark",
        "\ufeff\ufefftwo \ufeff\ufeff",
        "",
        "  padded\t",
        "e\u0301\u2028\x00",
    ]
    raw_lines += [f"line {i * 7919 % 1000}" for i in range(3000)]
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "2000",
    }
    with settings(spark, small_partitions_conf):
        write_landing(lines(spark, raw_lines[:2000]).repartition(5), lake.landing)
        write_landing(lines(spark, raw_lines[2000:]), lake.landing)
        assert len(read_data_files(lake.landing)) > 10
        assert [
            row.line
            for row in read_landing(spark, lake.landing)
            .orderBy("delivery_id")
            .collect()
        ] == raw_lines


def test_latest_landing_reads_today_and_falls_back_to_yesterday(spark, lake):
    def read_latest_rows():
        latest_df = read_latest_landing(spark, lake.landing, TODAY)
        return latest_df and bag(latest_df, "folder", "line")

    for day_offset, text in ((-2, "older"), (1, "tomorrow")):
        write_landing(lines(spark, [text], NOW + day_offset * DAY), lake.landing)
    assert read_latest_rows() is None
    write_landing(
        lines(spark, ["yesterday"], NOW - timedelta(microseconds=1)), lake.landing
    )
    assert read_latest_rows() == [("2024/01/30", "yesterday")]
    hour_dir = Path(lake.landing, "2024/01/31/07")
    hour_dir.mkdir(parents=True)
    (hour_dir / "written by another tool").write_text("today\n")
    assert read_latest_rows() == [("2024/01/31", "today")]


def test_typed_features_round_trip_through_json(spark, odd_dir):
    raw_df = Snapshot(spark, odd_dir).table("raw_quakes")
    assert_same_rows(
        parse_event_lines(format_event_lines(raw_df)).drop("line", "malformed"),
        extract_event_fields(raw_df),
    )


def test_read_raw_events_supports_schema_inference(spark, lake):
    write_landing(lines(spark, [feature(felt=3)]), lake.landing)
    assert tuples(
        read_raw_events(spark, lake.landing).select("id", "properties.mag")
    ) == [("a", 1.21)]
    assert tuples(
        read_raw_events(spark, lake.landing, schema=None).select("properties.felt")
    ) == [(3,)]


def test_invalid_value_nulls_only_its_own_field(spark):
    features = [
        feature(7, position=("east", 10.0, [3]), mag="1.5", place=["x"]),
        feature(time=1.5e12),
        feature(time=10**18),
    ]
    parsed_df = parse_event_lines(lines(spark, features))
    assert tuples(
        parsed_df,
        "malformed",
        "id",
        "longitude",
        "latitude",
        "time_ms",
        "magnitude",
        "location",
    ) == [
        (False, None, None, 10.0, ms("2024-01-15 10:59:59.123"), None, None),
        *[(False, "a", 20.123, 10.456, None, 1.21, None)] * 2,
    ]


def test_parsing_writes_valid_lines_and_quarantines_invalid_lines(spark, lake):
    today_df = lines(
        spark, [feature("a"), " {broken ", feature("b", time=0)]
    ).withColumn("file_path", lit("f"))
    ingest.parse_landing(lines(spark, [feature("old")], NOW - DAY), lake)
    for _ in range(2):
        ingest.parse_landing(today_df, lake)
    assert bag(spark.read.parquet(f"{lake.derived}/events"), "id", "arrival_date") == [
        ("a", TODAY),
        ("old", TODAY - DAY),
    ]
    assert bag(
        spark.read.parquet(f"{lake.quarantine}/lines"), "status", "file_path", "line"
    ) == [
        ("malformed", "f", " {broken "),
        ("no_time", "f", json.dumps(feature("b", time=0))),
    ]


def make_mock_http_feed(log_path: Path, refused: str | None = None) -> HttpFeed:
    """Return a feed with a placeholder URL and a mock transport that logs each request."""
    features = list(zip(FEED_TIMES, FEED, strict=True))

    def mock_get(url):
        query = dict(parse_qsl(urlsplit(url).query))
        with log_path.open("a") as file:
            print(json.dumps(query), file=file)
        if query["starttime"] == refused:
            return 503, None
        start, end = (
            datetime.fromisoformat(query[name]) for name in ("starttime", "endtime")
        )
        return 200, json.dumps(
            {
                "features": [
                    item
                    for time, item in features
                    if start <= datetime.fromisoformat(time) <= end
                ]
            }
        )

    return HttpFeed(
        "https://feed.invalid/query", http.HttpClient(mock_get, backoff_seconds=0)
    )


@pytest.mark.parametrize("recorded", [False, True])
def test_no_events_are_dropped_or_duplicated_at_slice_boundaries(
    spark, tmp_path, recorded
):
    recorded_rows = [
        {"time_ms": item["properties"]["time"], "line": json.dumps(item)}
        for item in FEED
    ]
    log_path = tmp_path / "requests"
    feed = (
        RecordedFeed(make_df(spark, recorded_rows, record(time_ms=LONG, line=TEXT)))
        if recorded
        else make_mock_http_feed(log_path)
    )
    first, second, last = slices = [
        ("2024-01-01T00:00:00", "2024-01-02T00:00:00"),
        ("2024-01-02T00:00:00", "2024-01-03T00:00:00"),
        ("2024-01-03T00:00:00", "2024-01-03T12:00:00"),
    ]
    features_df = read_event_feed(spark, feed, RANGE)
    expected = [
        (event_id, *bounds)
        for event_id, bounds in zip(
            FEED_TIMES[1:5], (first, second, last, last), strict=True
        )
    ]
    assert bag(features_df, "id", "starttime", "endtime") == expected
    if not recorded:
        expected_requests = [
            json.dumps({"format": "geojson", "starttime": start, "endtime": end})
            for start, end in slices
        ]
        assert sorted(log_path.read_text().splitlines()) == expected_requests


def test_fetch_raises_after_retries_are_exhausted(spark, tmp_path):
    log_path = tmp_path / "requests"
    with pytest.raises(
        FeedError, match="2024-01-02T00:00:00 to 2024-01-03T00:00:00.*503"
    ):
        ingest.fetch_features_in_range(
            spark,
            make_mock_http_feed(log_path, refused="2024-01-02T00:00:00"),
            RANGE,
            NOW,
        )
    assert (
        log_path.read_text().count('"starttime": "2024-01-02')
        == http.HttpClient.attempts
    )


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (HTTPError("url", 404, "absent", None, None), (404, None)),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_transport_errors_to_responses(monkeypatch, error, reply):
    def mock_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(http, "urlopen", mock_urlopen)
    assert http.http_get("https://feed.invalid/query") == reply


def test_explode_features_preserves_raw_element_text(spark):
    elements = [
        '{"id": "a", "x": 1, "x": 2}',
        '{"n": 1e400, "s": "\\ud800"}',
        "1" * 42,
        '"text"',
        "null",
    ]
    body = f'{{"features": null, "features": [{", ".join(elements)}], "more": {{"features": []}}}}'
    exploded_df = explode_features(
        make_df(spark, [{"http_status": 200, "body": body}], FEED_RESPONSE_SCHEMA)
    )
    assert tuples(exploded_df, "line", "id") == [
        (element, "a" if "id" in element else None) for element in elements
    ]


def test_explode_features_keeps_deeply_nested_element_and_its_siblings(spark):
    nested_element = f'{{"x": {'[{"y":' * 50_000}1{"}]" * 50_000}, "id": "d\\u00e9ep", "properties": {{"time": -7}}}}'
    elements = ['{"id": "a"}', nested_element, '{"id": 7, "properties": {"time": 1.0}}']
    body = f'{{"features": [{", ".join(elements)}]}}'
    exploded_df = explode_features(
        make_df(spark, [{"http_status": 200, "body": body}], FEED_RESPONSE_SCHEMA)
    )
    assert tuples(exploded_df, "line", "id", "time_ms") == list(
        zip(elements, ["a", "déep", None], [None, -7, None])
    )


def test_parses_body_exceeding_variant_size_limit(spark):
    elements = repeat(lit(f'{{"id": "a", "place": "{"x" * 14_000}"}},'), 10_000)
    columns = {
        "http_status": lit(200),
        "body": concat(lit('{"features": ['), elements, lit("null]}")),
    }
    responses_df = (
        spark.range(1)
        .selectExpr("id AS fetch_id", "id AS feed_id")
        .withColumns(columns)
    )
    assert tuples(ingest_summary(responses_df), "status_code", "ingested") == [
        (200, 10_001)
    ]


@pytest.mark.parametrize("allowed", ["false", "true"])
def test_duplicate_json_key_uses_last_value_regardless_of_session_config(
    spark, allowed
):
    duplicate_key_df = lines(
        spark, ['{"id": 1, "id": "b", "properties": {"mag": "text", "time": 5}}']
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": allowed}):
        assert tuples(
            parse_event_lines(duplicate_key_df),
            "malformed",
            "id",
            "magnitude",
            "time_ms",
        ) == [(False, "b", None, 5)]
        assert bag(
            schema_audit(duplicate_key_df).filter("path = 'id'"), "json_type"
        ) == [("string",)]


def test_landing_moves_each_file_once(spark, lake, monkeypatch):
    write_landing(lines(spark, [feature("earlier")]), lake.landing)
    moved_paths = []
    original_move = FileSystemClient.move
    monkeypatch.setattr(
        FileSystemClient,
        "move",
        lambda self, source, target: moved_paths.append(target)
        or original_move(self, source, target),
    )
    write_landing(lines(spark, [feature("later")]), lake.landing)
    assert (
        sum("/events-" in target for target in moved_paths) == 1
        and len(read_data_files(lake.landing)) == 2
    )
