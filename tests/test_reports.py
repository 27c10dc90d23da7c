"""Tests for the monitoring and audit reports, using small synthetic inputs and hand-computed expected values."""

import json
import math
from datetime import date, timedelta

import pytest

from tests.support import (
    NOW,
    make_archive_response,
    parse_utc,
    bag,
    deliveries,
    feature,
    hourly,
    layer_row,
    tuples,
    weather_record,
    write_snapshot,
)
from tremorlake.queries.catalog import QUERIES
from tremorlake.sources.snapshot import TABLES

DAY = date(2024, 1, 15)
HOURS = ["2024-01-15T09:00", "2024-01-15T10:00"]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_snapshot(tmp_path, dict.fromkeys(TABLES, []) | tables)
    )


def make_request_row(
    fetch_id: int,
    start_hour: int,
    end_hour: int,
    body: str | None = "{}",
    status: int | None = 200,
) -> dict:
    times = {
        "start_time": NOW + timedelta(hours=start_hour),
        "end_time": NOW + timedelta(hours=end_hour),
        "fetched_at": NOW,
    }
    return {
        "fetch_id": fetch_id,
        "feed_id": 1,
        "http_status": status,
        "body": body,
        **times,
    }


def test_ingest_run_summary(report):
    bodies = [
        '{"features": [null, {}]}',
        '{"features": []}',
        '{"features": null}',
        '{"Features": [1]}',
    ]
    bodies += ['{"features": {}}', '{"features": [1]', "[]", None]
    rows = [
        *(make_request_row(n, 0, 1, body) for n, body in enumerate(bodies)),
        make_request_row(9, 0, 1, bodies[0], None),
    ]
    actual = bag(
        report("ingest_run_summary", feed_responses=rows),
        "fetch_id",
        "status_code",
        "ingested",
    )
    assert [row[1:] for row in actual] == [(200, 2), *[(204, 0)] * 3, *[(500, 0)] * 5]


def test_feed_coverage_gaps(report):
    rows = [
        make_request_row(1, 0, 2, status=503),
        make_request_row(2, 1, 4),
        make_request_row(3, 2, 3),
        make_request_row(4, 4, 5, '{"features": 1}'),
    ]
    rows += [
        make_request_row(5, 5, 8, "{cut"),
        make_request_row(6, 7, 9),
        make_request_row(7, 20, 20),
    ]
    assert bag(
        report("feed_coverage_gaps", feed_responses=rows), "gap_start", "gap_seconds"
    ) == [
        (NOW, 3_600),
        (NOW + timedelta(hours=5), 7_200),
    ]


def test_raw_schema_audit(report):
    json_lines = [
        '{"p": {"m": 1, "l": [{"x": 1}]}}',
        '{"p": {"m": "1"}}',
        '{"p": null}',
        '{"p": {"m": 2.5}}',
        '{"p": 1',
    ]
    rows = [
        {"line_id": n, "arrived_at": NOW, "line": line}
        for n, line in enumerate(json_lines)
    ]
    assert bag(
        report("raw_schema_audit", raw_lines=rows),
        "path",
        "json_type",
        "line_count",
        "conflicting",
    ) == [
        ("p", "null", 1, False),
        ("p", "object", 3, False),
        ("p.l", "array", 1, False),
        ("p.m", "number", 2, True),
        ("p.m", "string", 1, True),
    ]


def test_weather_response_health(report):
    responses = {
        "timeout": make_archive_response(None, http_status=None),
        "http_error": make_archive_response(hourly(HOURS), http_status=429),
        "empty": make_archive_response(None),
        "ragged": make_archive_response(hourly(["junk"], [1.0, 2.0])),
        "bad_times": make_archive_response(hourly([HOURS[0], f"{HOURS[1]}Z"])),
        "irregular": make_archive_response(hourly(HOURS[::-1], [None, 1.0])),
        "null_values": make_archive_response(hourly(HOURS, [None, 1.0])),
        "sound": make_archive_response(hourly(HOURS)),
    }
    health_df = report(
        "weather_response_health", weather_responses=list(responses.values())
    )
    assert dict(tuples(health_df, "condition", "readings")) == dict(
        zip(responses, [0, 2, 0, 1, 2, 2, 2, 2], strict=True)
    )


def test_forecast_archive_error(report):
    responses = [
        make_archive_response(hourly(HOURS, [99.0, 99.0]), response_id=1),
        make_archive_response(hourly(HOURS, [10.0, 10.0]), response_id=2),
        make_archive_response(
            hourly(HOURS, [13.0, 6.0]), response_id=3, source="forecast"
        ),
        make_archive_response(
            hourly(HOURS, [50.0, 50.0]), (1.0, 1.0), response_id=4, source="forecast"
        ),
    ]
    errors_df = report("forecast_archive_error", weather_responses=responses).filter(
        "measure = 'temperature_2m'"
    )
    assert tuples(
        errors_df, "reading_date", "pairs", "mean_error", "mean_abs_error", "rmse"
    ) == [(DAY, 2, -0.5, 3.5, pytest.approx(math.sqrt(12.5)))]


def test_weather_retry_backlog(report):
    attempts = [(1.0, 500), (1.0, 200), (2.0, 400), (2.0, 429), (3.0, None), (3.0, 404)]
    responses = [
        make_archive_response(None, (0.0, lat), response_id=n, http_status=status)
        for n, (lat, status) in enumerate(attempts)
    ]
    backlog_df = report("weather_retry_backlog", weather_responses=responses)
    assert bag(backlog_df, "latitude", "attempts", "worth_retrying") == [
        (2.0, 2, True),
        (3.0, 2, False),
    ]


def test_duplicate_key_groups(report):
    overrides_by_id = {None: {}, "b": {"magnitude": None}, "c": {"temperature_2m": 2.0}}
    overrides_by_id["d"] = overrides_by_id["b"] | overrides_by_id["c"]
    rows = [
        row
        for event_id, overrides in overrides_by_id.items()
        for row in (layer_row(event_id), layer_row(event_id, **overrides))
    ]
    groups_df = report(
        "duplicate_key_groups",
        processed_quakes=[*rows, layer_row("b"), layer_row("alone")],
    )
    assert bag(
        groups_df, "id", "row_count", "event_versions", "weather_versions", "cause"
    ) == [
        (None, 2, 1, 1, "copies"),
        ("b", 3, 2, 1, "revisions"),
        ("c", 2, 1, 2, "fan_out"),
        ("d", 2, 2, 2, "both"),
    ]


def test_reconcile_processed_gold(report):
    processed = [
        layer_row("same"),
        layer_row("changed"),
        layer_row("changed", magnitude=2.0),
        layer_row("new"),
    ]
    gold = [
        layer_row("same"),
        layer_row("same"),
        layer_row("changed"),
        layer_row("old", None),
    ]
    columns = (
        "quake_date",
        "processed_rows",
        "gold_rows",
        "only_processed",
        "only_gold",
        "same_keys",
        "changed_keys",
    )
    assert bag(
        report(
            "reconcile_processed_gold", processed_quakes=processed, gold_quakes=gold
        ),
        *columns,
    ) == [
        (None, 0, 1, 0, 1, 0, 0),
        (DAY, 4, 3, 1, 0, 1, 1),
    ]


def test_gold_column_profile(report):
    rows = [layer_row(magnitude=value) for value in (10.0, 10.0, 99.99, -9.99, None)]
    profile_df = report("gold_column_profile", gold_quakes=rows).filter(
        "column_name = 'magnitude'"
    )
    columns = (
        "row_count",
        "null_count",
        "distinct_count",
        "min_value",
        "max_value",
        "out_of_range",
    )
    assert tuples(profile_df, *columns) == [(5, 1, 3, -9.99, 99.99, 2)]


def test_magnitude_trend_rolling(report):
    rows = [
        layer_row("a", "2023-12-26 10:00:00", magnitude=value) for value in (1.0, 6.0)
    ]
    rows += [
        layer_row(event_id, "2024-01-01 10:00:00", magnitude=mag)
        for event_id, mag in (("b", 1.0), ("c", 2.0), ("d", None))
    ]
    daily_rows = tuples(report("magnitude_trend_rolling", gold_quakes=rows))
    assert len(daily_rows) == 30
    assert [daily_rows[0][1:], daily_rows[1][1:], daily_rows[7][1:]] == [
        (3, 1.5, 4, 3.0),
        (0, None, 3, 1.5),
        (0, None, 0, None),
    ]


def test_geomap_grid_levels(report):
    rows = [layer_row("a", latitude=-0.005, longitude=9.995)] * 2 + [
        layer_row(None, latitude=-0.11, longitude=10.0)
    ]
    grid_df = report(
        "geomap_grid_levels", gold_quakes=[*rows, layer_row("off", latitude=90.01)]
    )
    assert bag(grid_df, "size", "y", "x", "row_count", "event_count") == [
        (10, -2, 100, 1, 0),
        (10, -1, 100, 2, 1),
        (100, -1, 10, 3, 1),
        (1000, -1, 1, 3, 1),
    ]


def test_strongest_quakes_by_region(report):
    events = [
        ("a", 2.0, "x, y, Chile "),
        ("a", 5.0, "CHILE"),
        ("c", 3.0, "Chile"),
        ("B", 3.0, "z,chile"),
    ]
    events += [
        ("d", 1.0, "Chile"),
        ("e", None, "Chile"),
        ("f", 4.0, "somewhere, "),
        ("g", 4.5, None),
    ]
    rows = [
        layer_row(event_id, magnitude=magnitude, location=location)
        for event_id, magnitude, location in events
    ]
    assert bag(
        report("strongest_quakes_by_region", gold_quakes=rows),
        "region",
        "rank",
        "id",
        "region_events",
    ) == [
        *[("chile", rank, event_id, 4) for rank, event_id in enumerate("aBc", 1)],
        *[("unknown", rank, event_id, 2) for rank, event_id in enumerate("gf", 1)],
    ]


def test_activity_spike_days(report):
    # Jan 8 is exactly at the threshold (7 x 6 = 3 x 14), so it is not a spike. By Jan 9, Jan 1 is outside the 7-day window.
    counts = {1: 14, 8: 6, 9: 5, 20: 4}
    rows = [
        layer_row(str(n), f"2024-01-{day:02} 10:00:00")
        for day, count in counts.items()
        for n in range(count)
    ]
    spikes = bag(
        report("activity_spike_days", gold_quakes=rows * 2),
        "quake_day",
        "events",
        "prior_events",
    )
    assert spikes == [(date(2024, 1, 1), 14, 0), (date(2024, 1, 9), 5, 6)]


def test_own_weather_lost_in_join(report):
    overrides_by_id = {
        "met": {},
        "cell": {"position": (20.2, 10.456)},
        "day": {"time": "2024-01-16T00:00:00"},
    }
    overrides_by_id["junk"] = {"time": "junk"}
    records = [
        weather_record(f"{event_id}_2024-01-15T10-59-59", **overrides)
        for event_id, overrides in overrides_by_id.items()
    ]
    raw = deliveries([feature(event_id) for event_id in [*overrides_by_id, "none"]])
    unmatched_df = report(
        "own_weather_lost_in_join", raw_quakes=raw, weather_records=records
    )
    assert bag(unmatched_df, "delivery_id", "cause") == [
        (1, "other_cell"),
        (2, "other_day"),
        (3, "unusable_record"),
    ]


def test_redelivery_profile(report):
    raw = deliveries(
        [feature("a", updated=version) for version in (2, 2, 3, 2, None)]
        + [feature(None)]
    )
    raw.append({**raw[2], "delivery_id": 9, "arrived_at": parse_utc("2024-02-01")})
    columns = "deliveries", "new_events", "revisions", "repeats", "outdated"
    assert bag(report("redelivery_profile", raw_quakes=raw), *columns) == [
        (1, 0, 0, 1, 0),
        (5, 1, 1, 1, 2),
    ]


def test_orphan_weather_records(report):
    raw = deliveries(
        [feature("a", position=None), feature(None), feature("untimed", None)]
    )
    json_lines = [json.dumps(feature("landed")), json.dumps(feature("cut"))[:-1]]
    landing_rows = [
        {"line_id": n, "arrived_at": NOW, "line": line}
        for n, line in enumerate(json_lines)
    ]
    records = [
        weather_record(f"{event_id}_2024-01-15T10-59-59")
        for event_id in ("a", "A", "unknown", "landed", "cut")
    ]
    orphans_df = report(
        "orphan_weather_records",
        raw_quakes=raw,
        raw_lines=landing_rows,
        weather_records=records,
    )
    assert bag(orphans_df, "enrichment_key") == [
        ("A_2024-01-15T10-59-59",),
        ("cut_2024-01-15T10-59-59",),
    ]


def test_flatten_hourly_readings(report):
    series = hourly([HOURS[0], f"{HOURS[1]}Z"], [0.0, 1.5, 2.5])
    responses = [
        make_archive_response(series),
        make_archive_response(series, http_status=500),
        make_archive_response(None),
    ]
    readings_df = report("flatten_hourly_readings", weather_responses=responses)
    assert bag(
        readings_df,
        "position",
        "reading_time",
        "temperature_2m",
        "wind_speed_10m",
        "complete",
    ) == [
        (0, parse_utc("2024-01-15 09:00"), 0.0, 1.0, True),
        (1, None, 1.5, 1.0, False),
        (2, None, 2.5, None, False),
    ]


def test_daily_mean_repeat_bias(report):
    magnitudes = [
        ("a", 1.0),
        ("a", 1.0),
        ("a", 4.0),
        ("A", 6.0),
        ("A", None),
        (None, 9.0),
    ]
    rows = [
        layer_row(event_id, magnitude=magnitude) for event_id, magnitude in magnitudes
    ]
    assert tuples(report("daily_mean_repeat_bias", gold_quakes=rows)) == [
        (DAY, 4, 2, 3.0, 4.25, 3)
    ]


def test_magnitude_by_time_bucket(report):
    magnitude_by_time = {
        "2024-01-15 10:14:59": 1.0,
        "2024-01-15 10:15:00": None,
        "2024-01-15 12:00:00": 4.0,
        None: 9.0,
    }
    rows = [
        layer_row(time=time, magnitude=magnitude)
        for time, magnitude in magnitude_by_time.items()
    ]
    noon_bucket = (parse_utc("2024-01-15 12:00"), 1, 4.0, 4.0)
    assert bag(report("magnitude_by_time_bucket", gold_quakes=rows)) == [
        *[
            (15, parse_utc("2024-01-15 10:00"), 1, 1.0, 1.0),
            (15, parse_utc("2024-01-15 10:15"), 1, None, None),
            (15, *noon_bucket),
        ],
        *[(60, parse_utc("2024-01-15 10:00"), 2, 1.0, 1.0), (60, *noon_bucket)],
        *[(360, parse_utc("2024-01-15 06:00"), 2, 1.0, 1.0), (360, *noon_bucket)],
        # Weekly buckets are aligned to the Unix epoch, so they start on a Thursday.
        *[
            (1_440, parse_utc("2024-01-15"), 3, 2.5, 4.0),
            (10_080, parse_utc("2024-01-11"), 3, 2.5, 4.0),
        ],
    ]


def test_magnitude_by_temperature_band(report):
    pairs = [(-0.1, 7.0), (0.0, 1.0), (4.9, 1.0), (2.0, 4.0), (2.0, None), (None, 3.0)]
    rows = [
        layer_row(temperature_2m=temperature, magnitude=magnitude)
        for temperature, magnitude in pairs
    ]
    cold_band, mild_band = tuples(
        report(
            "magnitude_by_temperature_band",
            gold_quakes=[*rows, layer_row(time="2023-12-31")],
        )
    )
    assert cold_band == (
        -5,
        1,
        7.0,
        7.0,
        7.0,
        7.0,
        None,
    ) and mild_band == pytest.approx((0, 3, 2, 1, 3.4, 4, math.sqrt(3)))


def test_weather_before_quake(report):
    hours = [f"2024-01-15T{hour:02}:00" for hour in (4, 5, 7, 10, 11)]
    older_response = make_archive_response(
        hourly(hours, [50.0, None, 50.0, 6.0, 50.0], wind_speed_10m=[9.0, 3.0])
    )
    newer_response = make_archive_response(
        hourly([hours[2]] * 2, [2.0, 50.0], relative_humidity_2m=[0.5, 0.1]),
        response_id=2,
    )
    raw = deliveries([feature(time="2024-01-15 10:00"), feature(position=(1.0, 2.0))])
    result_df = report(
        "weather_before_quake",
        raw_quakes=raw,
        weather_responses=[older_response, newer_response],
    )
    assert tuples(result_df) == [(0, 3, 4.0, 2.0, 6.0, 0.5, 3.0)]


def test_weather_coverage_by_day(report):
    features = [
        feature("a"),
        feature("a"),
        feature("b", position=(20.115, 10.455)),
        feature("a", position=(20.125, 10.456)),
    ]
    tables = {
        "raw_quakes": deliveries([*features, feature(time=-500)]),
        "weather_records": [weather_record()],
    }
    assert bag(report("weather_coverage_by_day", **tables)) == [
        (date(1970, 1, 1), 1, 0, 0, 1),
        (DAY, 4, 2, 1, 1),
    ]


def test_join_fanout_by_cell_day(report):
    raw = deliveries(
        [
            feature("a"),
            feature("a"),
            feature(None),
            *[feature("b", position=(1.0, 2.0))] * 2,
        ]
    )
    records = [
        *map(weather_record, "12"),
        weather_record("3", "junk"),
        weather_record("4", position=(1.0, 2.0)),
    ]
    fanout_df = report(
        "join_fanout_by_cell_day", raw_quakes=raw, weather_records=records
    )
    assert tuples(fanout_df) == [(DAY, 10.46, 20.12, 3, 2, 1, 6, 0.75)]


def test_late_arrival_profile(report):
    times = [
        "2024-01-31 00:00:00.500",
        "2024-01-30",
        "2024-01-29 23:00",
        "2024-01-29 22:00",
        0,
        None,
    ]
    (actual,) = tuples(
        report(
            "late_arrival_profile",
            raw_quakes=deliveries([feature(time=time) for time in times]),
        )
    )
    assert actual[:4] == (NOW.date(), 4, 2, 1) and actual[4:] == pytest.approx(
        (88_200, 93_060, 93_600)
    )


def test_weather_magnitude_correlation(report):
    values = [("a", 0.0, 1.0), ("a", 0.0, 1.0), ("b", 0.0, 2.0), ("c", 3.0, 6.0)]
    rows = [
        layer_row(event_id, temperature_2m=temp, magnitude=mag, wind_speed_10m=None)
        for event_id, temp, mag in values
    ]
    humidity, temperature, wind = bag(
        report("weather_magnitude_correlation", gold_quakes=rows)
    )
    assert temperature[1:] == pytest.approx(
        (3, 9 / math.sqrt(6 * 14), math.sqrt(3) / 2)
    )
    assert (humidity[1:], wind[1:]) == ((3, None, None), (0, None, None))


def test_approx_busiest_locations(report):
    counts = {"Town": 1_990, "town": 5, "": 4, "Town ": 1, None: 50}
    rows = [
        layer_row(location=location)
        for location, count in counts.items()
        for _ in range(count)
    ]
    actual = bag(report("approx_busiest_locations", gold_quakes=rows))
    assert actual == [("", 4, 2_000), ("Town", 1_990, 2_000), ("town", 5, 2_000)]
