"""Tests for weather enrichment and the weather store."""

import json
import logging
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    NOW,
    TODAY,
    NO_AUTO_TUNING_CONF,
    SimulatedCrash,
    make_archive_response,
    parse_utc,
    bag,
    read_data_files,
    events,
    executed_plan,
    failing,
    feature,
    make_df,
    hourly,
    lines,
    settings,
    spark_work,
    tuples,
    weather_record,
)
from tremorlake.functions.times import lookback_bounds
from tremorlake.operators.enrich import (
    distinct_requests,
    filter_enrichable,
    match_weather,
    route_requests,
)
from tremorlake.plans import enrich
from tremorlake.schemas import WEATHER_RECORD_SCHEMA, WEATHER_RESPONSE_SCHEMA
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.folder import FileTable
from tremorlake.sources.http import HttpClient
from tremorlake.sources.landing import write_landing
from tremorlake.sources.weather_service import (
    HttpWeatherService,
    RecordedWeatherService,
    CachedWeatherService,
)
from tremorlake.sources.weather_store import read_weather, write_weather

HOURS = ["2024-01-15T09:00", "2024-01-15T10:00", "2024-01-15T11:00"]


def service(spark, *responses) -> RecordedWeatherService:
    return RecordedWeatherService(
        make_df(
            spark,
            responses or [make_archive_response(hourly(HOURS))],
            WEATHER_RESPONSE_SCHEMA,
        )
    )


def stored(spark, lake, *columns) -> list[tuple]:
    return bag(read_weather(spark, lake.weather), *columns or ["enrichment_key"])


@pytest.mark.parametrize(
    ("time", "source"),
    [("2024-01-30", "forecast"), ("2024-01-29 23:59:59.999", "archive")],
)
def test_routes_events_since_yesterday_to_forecast(spark, time, source):
    requests_df = distinct_requests(
        route_requests(
            filter_enrichable(events(spark, [feature(time=time)] * 2)), TODAY
        )
    )
    event_date = parse_utc(time).date()
    expected_params = (
        (1, None, None) if source == "forecast" else (None, event_date, event_date)
    )
    assert tuples(
        requests_df, "source", "past_days", "start_date", "end_date", "event_keys"
    ) == [(source, *expected_params, 1)]


@pytest.mark.parametrize(
    ("series", "outcome"),
    [
        (hourly(HOURS, [0.0, 0.0, 0.0]), "enriched"),
        (hourly(HOURS, [1.0, None, 1.0]), "incomplete"),
        (hourly(HOURS, wind_speed_10m=[1.0]), "no_match"),
        (None, "no_match"),
    ],
)
def test_selects_reading_before_validating_values(spark, lake, series, outcome):
    result = enrich.enrich_events(
        events(spark, [feature()]),
        service(spark, make_archive_response(series)),
        lake,
        TODAY,
    )
    assert result.outcomes == {outcome: 1}
    assert len(stored(spark, lake)) == result.enriched


def test_duplicate_event_is_counted_twice_stored_once_and_skipped_on_rerun(spark, lake):
    write_landing(
        lines(spark, [feature(), feature(time="2024-01-15 10:59:59.900")]), lake.landing
    )
    first_run = enrich.enrich_latest_landing(spark, service(spark), lake, TODAY)
    files = read_data_files(lake.weather.path)
    assert (first_run.enriched, first_run.skipped) == (2, 0)
    assert [json.loads(text) for text in files.values()] == [
        weather_record(time="2024-01-15T10:59:59.900000")
    ]

    second_run = enrich.enrich_latest_landing(spark, service(spark), lake, TODAY)
    assert (second_run.enriched, second_run.skipped) == (0, 2)
    assert read_data_files(lake.weather.path) == files


def test_quarantines_malformed_lines_and_failed_lookups_without_failing(
    spark, lake, caplog
):
    write_landing(
        lines(spark, ["{cut", feature("b", position=(1.0, 2.0)), feature()]),
        lake.landing,
    )
    enrich.enrich_latest_landing(spark, service(spark), lake, TODAY)
    assert stored(spark, lake) == [("a_2024-01-15T10-59-59",)]
    assert "lookup_failed" in caplog.text
    assert bag(
        spark.read.parquet(f"{lake.quarantine}/enrichment"),
        "outcome",
        "enrichment_key",
        "line",
    ) == [
        ("lookup_failed", "b_2024-01-15T10-59-59", None),
        ("malformed", None, "{cut"),
    ]


def test_old_partitions_are_enriched_only_by_backfill(spark, lake, caplog):
    write_landing(lines(spark, [feature()], NOW - timedelta(days=2)), lake.landing)
    with caplog.at_level(logging.INFO, "tremorlake"):
        assert enrich.enrich_latest_landing(spark, service(spark), lake, TODAY) is None
    assert "nothing to enrich" in caplog.text and not lake.weather.exists(spark)
    assert enrich.backfill(spark, service(spark), lake, TODAY).enriched == 1


def test_file_per_key_store_supports_read_append_and_compaction(spark, lake):
    keys = ["a_2024-01-15T10-59-59", "x+y z%_2024-01-15T10-59-58"]
    Path(lake.weather.path).mkdir(parents=True)
    for key in keys:
        content = {
            name: value
            for name, value in weather_record().items()
            if name != "enrichment_key"
        }
        Path(lake.weather.path, f"{key}.json").write_text(json.dumps(content))
    result = enrich.enrich_events(
        events(spark, [feature("a"), feature("b")]), service(spark), lake, TODAY
    )
    assert result.outcomes == {"skipped": 1, "enriched": 1}

    compacted_df = enrich.compact_weather(read_weather(spark, lake.weather), lake)
    assert bag(compacted_df, "event_id", "sound") == [
        ("a", True),
        ("b", True),
        ("x+y z%", False),
    ]
    assert [
        name.partition("/")[0] for name in read_data_files(f"{lake.derived}/weather")
    ] == ["weather_date=2024-01-15"]


def test_refresh_preserves_all_keys_and_recovers_from_crash(spark, lake):
    records = [
        weather_record(temperature_2m=9.0),
        weather_record("other", "junk", temperature_2m=None),
    ]
    write_weather(make_df(spark, records, WEATHER_RECORD_SCHEMA), lake.weather)
    with failing(
        FileSystemClient, "move", SimulatedCrash(), matching="/rows/"
    ), pytest.raises(SimulatedCrash):
        enrich.refresh_from_archive(spark, service(spark), lake)
    for _ in range(2):
        enrich.refresh_from_archive(spark, service(spark), lake)
        assert stored(spark, lake, "enrichment_key", "temperature_2m") == [
            ("a_2024-01-15T10-59-59", 1.0),
            ("other", None),
        ]


def test_refresh_skips_write_when_unchanged(spark, lake):
    write_weather(
        make_df(spark, [weather_record(temperature_2m=None)], WEATHER_RECORD_SCHEMA),
        lake.weather,
    )

    def run_refresh(time_range=None) -> tuple[bool, bool]:
        files_before = read_data_files(lake.weather.path)
        refreshed = (
            enrich.refresh_from_archive(spark, service(spark), lake, time_range)
            .first()
            .refreshed
        )
        return refreshed, read_data_files(lake.weather.path) != files_before

    assert run_refresh(lookback_bounds(NOW, days=7)) == (False, False)
    assert run_refresh() == (True, True)
    assert run_refresh() == (True, False)


def test_http_requests_are_deduplicated_and_resent_only_after_failure(
    spark, lake, tmp_path
):
    log_path = tmp_path / "requests"
    body = json.dumps({"hourly": hourly([*HOURS, "2024-01-30T10:00"])})

    def mock_get(url):
        with log_path.open("a") as file:
            print(url, file=file)
        return (400, None) if "latitude=2.0" in url else (200, body)

    # These URLs are placeholders.
    http_service = HttpWeatherService(
        "https://weather.invalid/forecast",
        "https://weather.invalid/archive",
        HttpClient(mock_get),
    )
    cached_service = CachedWeatherService(http_service, lake.weather_answers, TODAY)
    features = [
        feature("a"),
        feature("b"),
        feature("recent", "2024-01-30 10:00"),
        feature("refused", position=(1.0, 2.0)),
    ]
    assert enrich.enrich_events(
        events(spark, features), cached_service, lake, TODAY
    ).outcomes == {"enriched": 3, "lookup_failed": 1}

    sent_requests = {
        (urlsplit(url).path, frozenset(parse_qsl(urlsplit(url).query)))
        for url in log_path.read_text().splitlines()
    }
    base_params = {
        "latitude": "10.456",
        "longitude": "20.123",
        "hourly": "temperature_2m,relative_humidity_2m,wind_speed_10m",
    }
    assert (
        "/forecast",
        frozenset({**base_params, "past_days": "1"}.items()),
    ) in sent_requests
    assert (
        "/archive",
        frozenset(
            {
                **base_params,
                "start_date": "2024-01-15",
                "end_date": "2024-01-15",
            }.items()
        ),
    ) in sent_requests
    assert bag(spark.read.parquet(lake.weather_answers), "latitude", "http_status") == [
        (2.0, 400),
        *[(10.456, 200)] * 2,
    ]

    assert (
        enrich.enrich_events(
            events(spark, [*features, feature("c")]), cached_service, lake, TODAY
        ).enriched
        == 1
    )
    assert sorted(Counter(log_path.read_text().splitlines()).values()) == [1, 1, 2]


class RecordingWeatherService(RecordedWeatherService):
    """Test spy that records the latitude of each request."""

    asked = []

    def respond(self, requests):
        self.asked.extend(row.latitude for row in requests.collect())
        return self.responses


def test_complete_responses_stay_cached_after_crash_and_date_rollover(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(RecordingWeatherService, "asked", [])
    all_hours = [f"2024-01-15T{hour:02}:00" for hour in range(24)]
    responses = [
        make_archive_response(hourly(all_hours if n else HOURS), (1.0, float(n)))
        for n in range(6)
    ]
    spy_service = RecordingWeatherService(
        make_df(spark, responses, WEATHER_RESPONSE_SCHEMA)
    )
    enrichable_df = filter_enrichable(
        events(spark, [feature(str(n), position=(1.0, float(n))) for n in range(6)])
    )
    requests_df = distinct_requests(route_requests(enrichable_df, TODAY))

    with failing(FileTable, "append", SimulatedCrash(), call=2), pytest.raises(
        SimulatedCrash
    ):
        CachedWeatherService(
            spy_service, lake.weather_answers, TODAY, requests_per_commit=2
        ).respond(requests_df)
    cached_latitudes = {
        row.latitude for row in spark.read.parquet(lake.weather_answers).collect()
    }
    spy_service.asked.clear()
    CachedWeatherService(spy_service, lake.weather_answers, TODAY).respond(requests_df)
    assert (
        cached_latitudes and set(spy_service.asked) == set(range(6)) - cached_latitudes
    )

    spy_service.asked.clear()
    assert (
        CachedWeatherService(
            spy_service, lake.weather_answers, TODAY + timedelta(days=1)
        )
        .respond(requests_df)
        .count()
        == 6
    )
    assert spy_service.asked == [0.0]


@pytest.mark.parametrize(
    ("threshold", "count", "shuffles"),
    [("10m", None, 0), ("-1", 900, 0), ("-1", None, 1)],
)
def test_match_weather_shuffles_series_at_most_once_and_avoids_skew(
    spark, tmp_path, threshold, count, shuffles
):
    responses = [
        make_archive_response(hourly(HOURS), (1.0, n / 100), response_id=n)
        for n in range(3_000)
    ]
    make_df(spark, responses, WEATHER_RESPONSE_SCHEMA).write.parquet(
        str(tmp_path / "answers")
    )
    weather_service = RecordedWeatherService(
        spark.read.parquet(str(tmp_path / "answers"))
    )
    skewed_features = [
        feature(str(n), position=(1.0, (n if n % 3 else 0) / 100)) for n in range(900)
    ]
    enrichable_df = filter_enrichable(events(spark, skewed_features)).repartition(16)
    with settings(
        spark, NO_AUTO_TUNING_CONF | {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        matched_df = match_weather(enrichable_df, weather_service, TODAY, count)
        assert matched_df.filter("temperature_2m = 1").count() == 900
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\(.*response_id",
                    executed_plan(matched_df),
                )
            )
            <= 2 * shuffles
        )
        assert (
            max(
                row[1]
                for row in matched_df.groupBy(spark_partition_id()).count().collect()
            )
            < 200
        )


def test_read_weather_prunes_files_by_date(spark, lake):
    keys = ["a_2024-01-15T10-00-00", "b_2024-01-16T10-00-00", "odd key"]
    write_weather(
        make_df(spark, [weather_record(key) for key in keys], WEATHER_RECORD_SCHEMA),
        lake.weather,
    )
    lake.weather.rewrite(lake.weather.read(spark))
    for key in ("c_2024-01-15T11-00-00", "d_2024-01-17T11-00-00"):
        Path(lake.weather.path, f"{key}.json").write_text('{"latitude": 1.0}')
    weather_df = read_weather(
        spark,
        lake.weather,
        make_df(spark, [weather_record(keys[0]), {}], WEATHER_RECORD_SCHEMA),
    )
    # Pruned files are never opened, so deleting them must not break the scan.
    for path in Path(lake.weather.path).glob("*2024-01-1[67]*.json"):
        path.unlink()
    assert bag(weather_df, "enrichment_key") == [
        (keys[0],),
        ("c_2024-01-15T11-00-00",),
        ("odd key",),
    ]


def test_enrichment_materializes_twice_and_counts_without_extra_actions(
    spark, lake, monkeypatch
):
    enrich.enrich_events(events(spark, [feature("done")]), service(spark), lake, TODAY)
    incoming_df = events(
        spark,
        [
            feature("done"),
            feature("new"),
            feature("far", position=(1.0, 2.0)),
            feature(time=0),
        ],
    )
    enrich.enrich_events(incoming_df.limit(0), service(spark), lake, TODAY)
    written_paths = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_paths.append(path) or original_parquet(self, path),
    )
    for action in ("collect", "count", "toArrow"):
        monkeypatch.setattr(
            type(incoming_df), action, lambda _: pytest.fail("a result was fetched")
        )
    with spark_work(spark) as metrics:
        result = enrich.enrich_events(incoming_df, service(spark), lake, TODAY)
    assert result.outcomes == dict.fromkeys(
        ["skipped", "enriched", "lookup_failed", "invalid"], 1
    )
    assert len(written_paths) == 2 and metrics.jobs <= 20


def test_rows_read_scale_linearly_with_request_batches(spark, lake, tmp_path):
    def measure_rows_read(num_batches: int) -> int:
        positions = [(1.0, float(n)) for n in range(5 * num_batches)]
        path = str(tmp_path / str(num_batches))
        make_df(
            spark,
            [make_archive_response(hourly(HOURS), position) for position in positions],
            WEATHER_RESPONSE_SCHEMA,
        ).write.parquet(path)
        enrichable_df = filter_enrichable(
            events(spark, [feature(position=position) for position in positions])
        )
        cached_service = CachedWeatherService(
            RecordedWeatherService(spark.read.parquet(path)),
            f"{path}-answers",
            TODAY,
            5,
        )
        with spark_work(spark) as metrics:
            assert cached_service.respond(
                distinct_requests(route_requests(enrichable_df, TODAY))
            ).count() == len(positions)
        return metrics.rows_read

    rows_read_1, rows_read_4, rows_read_16 = map(measure_rows_read, (1, 4, 16))
    assert 0 < rows_read_16 <= 4 * rows_read_4 <= 16 * rows_read_1


def test_response_cache_reads_only_requested_date_partitions(spark, lake):
    def get_input_files(day: str):
        requests_df = distinct_requests(
            route_requests(filter_enrichable(events(spark, [feature(time=day)])), TODAY)
        )
        return (
            CachedWeatherService(service(spark), lake.weather_answers, TODAY)
            .respond(requests_df)
            .inputFiles()
        )

    scanned_partitions = [
        {Path(name).parent.name for name in get_input_files(day)}
        for day in ("2024-01-15", "2024-01-16", "2024-01-30")
    ]
    assert scanned_partitions == [
        {f"asked_about=2024-01-{day}"} for day in (15, 16, 31)
    ]


@pytest.mark.parametrize(
    "time_range", [None, lookback_bounds(parse_utc("2024-01-15 12:00"), days=0.5)]
)
def test_refreshing_one_record_rewrites_only_its_file(spark, lake, time_range):
    other_day_record = weather_record("b_2024-01-16T10-00-00", "2024-01-16T10:00:00")
    same_file_record, later_batch_record = (
        weather_record(f"{name}_2024-01-15T10-59-59", position=(1.0, 2.0))
        for name in "cd"
    )
    for records in (
        [weather_record(temperature_2m=9.0), same_file_record, other_day_record],
        [later_batch_record],
    ):
        write_weather(make_df(spark, records, WEATHER_RECORD_SCHEMA), lake.weather)
    files_before = read_data_files(lake.weather.path)
    refreshed_df = enrich.refresh_from_archive(spark, service(spark), lake, time_range)
    assert [
        (key[0], is_refreshed)
        for key, is_refreshed in bag(refreshed_df, "enrichment_key", "refreshed")
    ] == [(name, name == "a") for name in "abcd"]
    assert (
        len(files_before.items() & read_data_files(lake.weather.path).items())
        == len(files_before) - 1
        == 2
    )
    assert stored(spark, lake, "temperature_2m") == [(1.0,)] * 4
