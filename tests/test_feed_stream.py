"""Tests for polling the feed into the raw layer, using a mock feed and a placeholder URL."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import parse_utc, bag, failing, make_df
from tests.test_ingest import FEED_TIMES, make_mock_http_feed
from tremorlake.functions.times import HOUR, TimeRange
from tremorlake.operators.ingest import parse_event_lines
from tremorlake.plans import ingest
from tremorlake.sources.feed import FeedError
from tremorlake.sources.feed_slices import SliceSchedule
from tremorlake.sources.landing import read_landing
from tremorlake.sources.request_log import (
    REQUEST_LOG_SCHEMA,
    missing_periods,
    request_log_table,
)
from tremorlake.streaming import feed
from tremorlake.streaming.batches import StreamConfig
from tremorlake.streaming.feed import FeedPoller

EXPECTED_LANDED = list(
    zip(["2024/01/02", "2024/01/03", *["2024/01/04"] * 3], FEED_TIMES[1:], strict=True)
)
SECOND_SLICE_START = "2024-01-02T00:00:00"


@pytest.fixture
def poller(lake, tmp_path):
    def make_poller(now: str, refused: str | None = None) -> FeedPoller:
        current_time = parse_utc(now)
        stream_config = StreamConfig(lake.checkpoints, None)
        slices = SliceSchedule(
            parse_utc("2024-01-01"), clock=lambda: current_time, per_part=2
        )
        source = make_mock_http_feed(tmp_path / "sent", refused)
        return FeedPoller(
            source,
            slices,
            lake.landing,
            request_log_table(lake.feed_requests),
            stream_config,
        )

    return make_poller


def landed(spark, lake) -> list[tuple]:
    return bag(parse_event_lines(read_landing(spark, lake.landing)), "folder", "id")


def read_request_log(spark, lake) -> list[tuple]:
    requests = bag(
        request_log_table(lake.feed_requests).read(spark),
        "start_time",
        "http_status",
        "status_code",
        "features",
    )
    return [(start.day, *outcome) for start, *outcome in requests]


def test_failed_slice_lands_nothing_and_restart_retries_only_that_slice(
    spark, lake, poller, tmp_path
):
    with pytest.raises(FeedError, match="1 feed requests failed"):
        poller("2024-01-04 23:59", refused=SECOND_SLICE_START).run(spark)
    assert landed(spark, lake) == EXPECTED_LANDED[:1] + EXPECTED_LANDED[2:]

    poller("2024-01-05").run(spark)
    assert landed(spark, lake) == EXPECTED_LANDED
    second_day_entries = [(2, 200, 200, 1), (2, 503, 500, 0)]
    assert read_request_log(spark, lake) == [
        (1, 200, 200, 1),
        *second_day_entries,
        (3, 200, 200, 3),
        (4, 200, 204, 0),
    ]
    sent_requests = [
        json.loads(line) for line in (tmp_path / "sent").read_text().splitlines()
    ]
    assert {
        "format": "geojson",
        "starttime": "2024-01-01T00:00:00",
        "endtime": SECOND_SLICE_START,
    } in sent_requests
    assert sorted(
        Counter(request["starttime"] for request in sent_requests).values()
    ) == [1, 1, 1, 4]


def test_crash_between_landing_and_logging_loses_no_data_when_responses_change(
    spark, lake, poller
):
    with failing(FeedPoller, "_log", OSError("stopped")), pytest.raises(
        StreamingQueryException
    ):
        poller("2024-01-04", refused=SECOND_SLICE_START).run(spark)
    poller("2024-01-04").run(spark)
    assert landed(spark, lake) == EXPECTED_LANDED
    assert sum(
        feature_count for *_, feature_count in read_request_log(spark, lake)
    ) == len(EXPECTED_LANDED)


def test_continuous_run_waits_one_interval_after_failure(
    spark, lake, poller, monkeypatch
):
    def mock_sleep(seconds):
        raise TimeoutError(seconds)

    monkeypatch.setattr(feed, "sleep", mock_sleep)
    with pytest.raises(TimeoutError, match="60"):
        replace(
            poller("2024-01-03", refused=SECOND_SLICE_START),
            schedule=StreamConfig(lake.checkpoints),
        ).run(spark)


def test_running_stream_fetches_each_slice_after_its_end_time(
    spark, lake, poller, tmp_path
):
    clock_dir = tmp_path / "clock"
    parse_datetime = datetime.fromisoformat
    clock_dir.mkdir()
    (clock_dir / "2024-01-01").touch()
    slices = SliceSchedule(
        parse_utc("2024-01-01"),
        clock=lambda: parse_datetime(max(clock_dir.iterdir()).name),
    )
    stream_config = StreamConfig(lake.checkpoints, timedelta(seconds=0.2))
    query = replace(poller("2024-01-01"), slices=slices, schedule=stream_config).start(
        spark
    )
    try:
        for day, expected_count in (("2024-01-02", 1), ("2024-01-03", 2)):
            (clock_dir / day).touch()
            # Wait twice: the first call may return after a trigger that read the clock before it advanced.
            for _ in range(2):
                query.processAllAvailable()
            assert landed(spark, lake) == EXPECTED_LANDED[:expected_count]
    finally:
        query.stop()


def test_slice_is_due_once_it_has_ended():
    start = parse_utc("2024-01-01")
    slice_duration = timedelta(hours=6)
    end_offsets = [
        SliceSchedule(
            start, slice_duration, lambda: start + hours * slice_duration / 6
        ).due_until()
        for hours in (-1, 5.99, 6, 13)
    ]
    assert [(end - start.timestamp()) / 3600 for end in end_offsets] == [0, 0, 6, 12]


def test_backfill_fetches_only_gaps_left_by_streaming_and_batch_runs(
    spark, lake, poller, tmp_path
):
    full_range = TimeRange(parse_utc("2024-01-01"), parse_utc("2024-01-05"))
    now = parse_utc("2024-01-05")
    poller("2024-01-02").run(spark)
    source = make_mock_http_feed(tmp_path / "sent later")
    batch_range = TimeRange(
        parse_utc("2024-01-03 01:02:03"), parse_utc("2024-01-03 04:05:06")
    )
    ingest.land_features(
        ingest.fetch_features_in_range(spark, source, batch_range, now), lake
    )
    for _ in range(2):
        ingest.land_features(
            ingest.fetch_features_in_gaps(spark, source, lake, full_range, now), lake
        )

    assert sorted(event_id for _, event_id in landed(spark, lake)) == sorted(
        event_id for _, event_id in EXPECTED_LANDED
    )
    assert sum(
        feature_count for *_, feature_count in read_request_log(spark, lake)
    ) == len(EXPECTED_LANDED)
    sent_requests = map(json.loads, (tmp_path / "sent later").read_text().splitlines())
    boundaries = [
        "02T00:00:00",
        "03T00:00:00",
        "03T01:02:03",
        "03T04:05:06",
        "04T04:05:06",
        "05T00:00:00",
    ]
    assert sorted(
        (request["starttime"][8:], request["endtime"][8:]) for request in sent_requests
    ) == list(zip(boundaries, boundaries[1:]))


def test_duplicate_batch_id_adds_no_request_log_entries(spark, lake, tmp_path):
    source = make_mock_http_feed(tmp_path / "sent")
    for start, end in (("2024-01-01", "2024-01-02"), ("2024-01-02", "2024-01-03")):
        ingest.land_features(
            ingest.fetch_features_in_range(
                spark,
                source,
                TimeRange(parse_utc(start), parse_utc(end)),
                parse_utc(end),
            ),
            lake,
            "run",
        )
    assert [day for day, *_ in read_request_log(spark, lake)] == [1]


def test_missing_periods_match_brute_force_hourly_coverage(spark, lake):
    rng = Random(1)
    base_time = parse_utc("2024-01-01")
    log_table = request_log_table(lake.feed_requests)
    requests = [
        (n, n + rng.randint(1, 9), rng.choice([200, 204, 500]))
        for n in rng.choices(range(200), k=50)
    ]
    periods = [
        (base_time + start * HOUR, base_time + end * HOUR, status)
        for start, end, status in requests
    ]
    rows = [
        {
            "start_time": start,
            "end_time": end,
            "status_code": status,
            "ingest_date": end.date(),
        }
        for start, end, status in periods
    ]
    log_table.append(make_df(spark, rows, REQUEST_LOG_SCHEMA))

    gaps_df = missing_periods(
        spark, log_table, TimeRange(base_time + 50 * HOUR, base_time + 170 * HOUR)
    )
    gap_ranges = [
        range((start - base_time) // HOUR, (end - base_time) // HOUR)
        for start, end, _ in bag(gaps_df)
    ]
    covered_hours = {
        hour
        for start, end, status in requests
        if status != 500
        for hour in range(start, end)
    }
    assert len(gap_ranges) > 3
    assert [hour for gap in gap_ranges for hour in gap] == [
        hour for hour in range(50, 170) if hour not in covered_hours
    ]
