"""Generate a small snapshot of edge-case rows. All data is synthetic, and much of it is deliberately malformed.

Values are sampled from short lists so that ties, duplicates and boundary cases often occur together.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import NOW, parse_utc, ms
from tremorlake.schemas import MEASURES

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

IDS = [
    None,
    "",
    "a",
    "A",
    "a ",
    "unknown",
    "x_y",
    "\u00e9",
    "e\u0301",
    "\uffee",
    "\U0001f30b",
    *map(str, range(70)),
]
POSITIONS = [
    *[
        (20.123, 10.456),
        (20.124, 10.4551),
        (20.126, 10.456),
        (20.135, 10.465),
        (20.3, 10.7),
        (20.15, 10.48),
    ]
    * 2,
    *[(1.005, -2.675), (1.01, -2.68), (-0.004, 0.004), (0.0, 0.0), (-0.01, -0.005)],
    *[
        (179.999, 5.0),
        (-179.999, 5.0),
        (180.0, 5.01),
        (-180.0, 5.01),
        (200.0, 5.0),
        (10.0, 90.0),
        (-170.0, 89.9),
    ],
]
EDGE_CASE_TIMES = [
    *[
        None,
        0,
        -1,
        -500,
        -86_400_500,
        ms("1968-05-04 01:50:05.798"),
        ms("2023-12-26"),
        ms("2023-12-31 23:59:59.999"),
    ],
    *map(
        ms,
        [
            "2024-01-01",
            "2024-01-29 23:59:59.999",
            "2024-01-30",
            "2024-01-31",
            "2024-01-31 00:00:00.500",
        ],
    ),
    ms("2024-01-31 00:00:01"),
]
MAGNITUDES = [
    None,
    -9.99,
    99.99,
    99.94,
    -3.0,
    10.0,
    -0.04,
    0.0,
    1.15,
    1.21,
    1.24,
    1.25,
    3.0,
    5.0,
    5.0,
    5.5,
    6.25,
]
PLACES = [
    *[
        None,
        "",
        " ",
        "Town, Region",
        "Town,REGION ",
        "x, y,\tregion",
        "Town,",
        "No comma",
        " padded ",
        "#remark",
    ],
    *[
        'say "hi", \\"',
        "two\nlines\r\nand\rmore",
        "\\N",
        "null",
        '"',
        '""',
        "\\",
        "Z\u00e9",
        "Ze\u0301",
        "\ufeffmark",
    ],
]
READING_VALUES = [None, 0.0, -0.1, -5.0, 4.9, 5.0, 12.5, 61.0, 100.0, 101.0]
INVALID_TIMES = [
    None,
    "",
    "n/a",
    "2024-02-30T10:00",
    "2024-01-29T24:00",
    "2024-01-29T10:00:00Z",
    " 2024-01-29T10:00",
]
MALFORMED_LINES = [
    *[
        "",
        " ",
        "null",
        "[]",
        "7",
        '"text"',
        "not JSON",
        "{}",
        '{"id": "cut',
        "{'id': 'a'}",
        '{"id": 01}',
    ],
    *[
        '{"id": "a"} junk',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"},{"id": "b"}',
        '{"id": "a"}]',
        '[{"id": "a"}]',
    ],
    *[
        '{"ID": "a", "a.b": 1, "a": {"b": 2, "c": {"d": {"e": [{"f": 1}], "": true}}}}',
        '{"id": "\\x"}',
    ],
]
WRONG_TYPE_VALUES = ["text", "1.5", "NaN", True, [1], {"time": 1}, 7, 7.5]


def _from_epoch_ms(milliseconds: int) -> datetime:
    return EPOCH + timedelta(milliseconds=milliseconds)


def _format_iso(timestamp: datetime) -> str:
    return timestamp.replace(tzinfo=None).isoformat()


def _maybe_edge_case(rng: Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_event_time(rng: Random) -> int | None:
    """Return a random event time in epoch milliseconds, or occasionally None.

    Most times fall on a 20-minute grid over four days, so gaps of exactly 1, 3, 6 and 24 hours occur.
    """
    base_time_ms = (
        ms("2024-01-28")
        + rng.randrange(4 * 72) * 1_200_000
        + rng.choice([0, 0, 0, 1, 500, 999])
    )
    return _maybe_edge_case(
        rng, 0.15, EDGE_CASE_TIMES, base_time_ms - rng.choice([0, 0, 0, 7 * 86_400_000])
    )


def _generate_features(rng: Random, count: int) -> list[dict]:
    features = []
    for _ in range(count):
        longitude, latitude = rng.choice(POSITIONS)
        incomplete_coordinates = [
            None,
            [],
            [longitude],
            [longitude, None, 1.0],
            [None, latitude],
            [longitude, latitude],
        ]
        properties = {
            "mag": rng.choice(MAGNITUDES),
            "place": rng.choice(PLACES),
            "time": _random_event_time(rng),
            "updated": rng.choice([None, -5, 1, 2, 3]),
            "status": rng.choice([None, "reviewed"]),
            "net": rng.choice([None, "", "n1", "N1"]),
            "ids": _maybe_edge_case(
                rng, 0.1, [f",{rng.choice(IDS[1:])},,other", "", ",", " a"], None
            ),
            "type": rng.choice([None, "earthquake", "quarry blast"]),
        }
        geometry = {
            "coordinates": _maybe_edge_case(
                rng, 0.12, incomplete_coordinates, [longitude, latitude, 3.0]
            )
        }
        new_feature = {
            "id": rng.choice(IDS),
            "properties": _maybe_edge_case(rng, 0.02, [None], properties),
            "geometry": _maybe_edge_case(rng, 0.02, [None], geometry),
        }
        existing_feature = rng.choice(features or [new_feature])
        features.append(
            _maybe_edge_case(
                rng,
                0.25,
                [existing_feature, {**existing_feature, "geometry": geometry}],
                new_feature,
            )
        )
    return features


def _maybe_inject_type_error(rng: Random, feature: dict) -> dict:
    """Return a copy of the feature, occasionally replacing one field with a value of the wrong JSON type."""
    feature_copy = json.loads(json.dumps(feature))
    properties = feature_copy["properties"] or {}
    geometry = feature_copy["geometry"] or {}
    fields = [(feature_copy, key) for key in feature_copy] + [
        (properties, key) for key in ("mag", "time", "place", "updated")
    ]
    fields += [(geometry, "coordinates"), (geometry.get("coordinates") or [0], 0)]
    if rng.random() < 0.2:
        container, key = rng.choice(fields)
        container[key] = rng.choice(WRONG_TYPE_VALUES)
    return feature_copy


def _extract_valid_events(
    features: list[dict],
) -> list[tuple[str, float, float, datetime]]:
    events = []
    for feature in features:
        coordinates = (feature["geometry"] or {}).get("coordinates") or []
        time_ms = (feature["properties"] or {}).get("time")
        if len(coordinates) > 1 and time_ms is not None:
            events.append(
                (
                    "unknown" if feature["id"] is None else feature["id"],
                    *coordinates[:2],
                    _from_epoch_ms(time_ms),
                )
            )
    return events


def _generate_hourly_series(rng: Random, day: datetime) -> dict | None:
    offset_hours = _maybe_edge_case(rng, 0.15, [998, 999, 1010, -1022, -1000, 24], 0)
    hours = [day + timedelta(hours=hour + offset_hours) for hour in range(24)]
    times = [_format_iso(hour)[: rng.choice([16, 16, 16, 19])] for hour in hours]
    variants = [
        times[::-1],
        times[::2],
        times[:12] * 2,
        [],
        None,
        [iso_time[:14] + "30" for iso_time in times],
    ]
    variants.append(
        [_maybe_edge_case(rng, 0.4, INVALID_TIMES, iso_time) for iso_time in times]
    )
    times = _maybe_edge_case(rng, 0.5, variants, times)
    series = {"time": times}
    for measure in MEASURES:
        values = [rng.choice(READING_VALUES[1:]) for _ in times or []]
        nullable_values = [rng.choice(READING_VALUES) for _ in values]
        series[measure] = _maybe_edge_case(
            rng,
            0.2,
            [None, values[:9], [*values, 1.0], nullable_values, nullable_values],
            values,
        )
    return _maybe_edge_case(rng, 0.03, [None], series)


def _generate_weather_responses(rng: Random, events: list[tuple]) -> list[dict]:
    responses = []
    for response_id in rng.sample(range(10_000), 500):
        _, longitude, latitude, event_time = rng.choice(events)
        day = event_time.replace(hour=0, minute=0, second=0, microsecond=0)
        source = "forecast" if day >= parse_utc("2024-01-30") else "archive"
        responses.append(
            {
                "response_id": response_id,
                "fetched_at": NOW - timedelta(hours=rng.randrange(60)),
                "source": _maybe_edge_case(
                    rng, 0.15, ["forecast", "archive", "Archive", ""], source
                ),
                "latitude": latitude,
                "longitude": longitude,
                "start_date": _maybe_edge_case(rng, 0.1, [None], day.date()),
                "http_status": _maybe_edge_case(rng, 0.2, [None, 429, 204], 200),
                "hourly": _generate_hourly_series(rng, day),
            }
        )
    return responses


def _generate_weather_records(rng: Random, events: list[tuple]) -> list[dict]:
    records = {}
    for event_id, longitude, latitude, event_time in rng.sample(events, 260):
        key_time = f"{event_time:%Y-%m-%dT%H-%M-%S}"
        iso_time = _format_iso(event_time)
        edge_case_keys = [
            key_time,
            f"gone_{key_time}",
            f"{event_id}_2024-02-30T00-00-00",
            f"{event_id}_{key_time} ",
            f"a\n_{key_time}",
            "",
        ]
        key = _maybe_edge_case(rng, 0.3, edge_case_keys, f"{event_id}_{key_time}")
        records[key] = {
            "enrichment_key": key,
            "written_at": NOW + timedelta(hours=rng.choice([-30, -1, -1, 0, 5])),
            "quake_time": _maybe_edge_case(
                rng,
                0.15,
                [
                    *INVALID_TIMES,
                    iso_time[:16],
                    iso_time[:19] + ".5",
                    iso_time + "\n",
                    iso_time[:19],
                ],
                iso_time,
            ),
            "latitude": latitude,
            "longitude": longitude,
            **{measure: rng.choice(READING_VALUES) for measure in MEASURES},
        }
    return list(records.values())


def _generate_feed_responses(rng: Random, features: list[dict]) -> list[dict]:
    responses = []
    for fetch_id in rng.sample(range(1000), 70):
        elements = [
            _maybe_edge_case(
                rng, 0.1, [None, 7, "text", []], _maybe_inject_type_error(rng, f)
            )
            for f in rng.sample(features, 8)
        ]
        body = json.dumps(
            {"features": elements},
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        edge_case_bodies = [
            None,
            body[:-9],
            body + "}",
            f"[{body}]",
            "{}",
            '{"Features": [1]}',
        ]
        edge_case_bodies += [
            f'{{"features": {value}}}'
            for value in ("null", "[]", "{}", '"[1]"', "[null]")
        ]
        start_time = NOW - timedelta(
            hours=rng.randrange(0, 400, 8), milliseconds=rng.choice([0, 0, 0, 300])
        )
        responses.append(
            {
                "fetch_id": fetch_id,
                "feed_id": rng.choice([1, 1, 1, 2, fetch_id]),
                "fetched_at": NOW - timedelta(hours=rng.randrange(-12, 100)),
                "start_time": start_time,
                "end_time": start_time
                + timedelta(hours=rng.choice([24, 24, 8, 100, 0, -1])),
                "http_status": _maybe_edge_case(rng, 0.15, [None, 500], 200),
                "body": _maybe_edge_case(rng, 0.35, edge_case_bodies, body),
            }
        )
    return responses


def _generate_layer_rows(rng: Random, events: list[tuple], count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        event_id, longitude, latitude, event_time = rng.choice(events)
        quake_time = event_time.replace(microsecond=0)
        new_row = {
            "id": event_id,
            "latitude": latitude,
            "longitude": longitude,
            "quake_time": quake_time,
            "quake_date": _maybe_edge_case(
                rng, 0.03, [parse_utc("2020-02-02").date()], quake_time.date()
            ),
            "magnitude": rng.choice(MAGNITUDES),
            "location": rng.choice(PLACES),
            "weather_latitude": latitude,
            "weather_longitude": longitude,
            "weather_time": quake_time
            + timedelta(microseconds=rng.choice([0, 1, -1, 250_000])),
            "weather_date": quake_time.date(),
            **{measure: rng.choice(READING_VALUES) for measure in MEASURES},
        }
        existing_row = rng.choice(rows or [new_row])
        row = _maybe_edge_case(
            rng,
            0.3,
            [existing_row, existing_row, {**existing_row, "temperature_2m": 1 / 3}],
            new_row,
        )
        rows.append(
            {
                column: _maybe_edge_case(rng, 0.03, [None], value)
                for column, value in row.items()
            }
        )
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    features = _generate_features(rng, 600)
    events = _extract_valid_events(features)
    json_lines = [
        json.dumps(
            _maybe_inject_type_error(rng, feature), ensure_ascii=rng.random() < 0.5
        )
        for feature in features[200:]
    ]
    json_lines = [
        _maybe_edge_case(rng, 0.05, [f" {line}\t", line[:-1]], line)
        for line in json_lines
    ] + MALFORMED_LINES * 2
    layer_rows = _generate_layer_rows(rng, events, 900)

    def random_arrival_time() -> datetime:
        return NOW + timedelta(
            hours=rng.choice([-50, -24, -1, 0, 0, 3, 23]),
            microseconds=rng.choice([0, -1]),
        )

    def add_ingestion_metadata(id_column: str, rows: list[dict]) -> list[dict]:
        row_ids = rng.sample(range(-100, 10_000), len(rows))
        return [
            {id_column: row_id, "arrived_at": random_arrival_time(), **row}
            for row_id, row in zip(row_ids, rows, strict=True)
        ]

    return {
        "feed_responses": _generate_feed_responses(rng, features),
        "raw_lines": add_ingestion_metadata(
            "line_id",
            [{"file_path": "quakes/made-up", "line": line} for line in json_lines],
        ),
        "raw_quakes": add_ingestion_metadata("delivery_id", features[:450]),
        "weather_responses": _generate_weather_responses(rng, events),
        "weather_records": _generate_weather_records(rng, events),
        "processed_quakes": layer_rows[:400],
        "gold_quakes": layer_rows[250:] + layer_rows[300:500],
    }
