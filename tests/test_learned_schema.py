"""Tests for the transform that infers its schema from the landed files. All input lines are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tests.support import bag, feature, make_df, lines, ms, weather_record
from tremorlake.operators.learned_schema import property_names, get_numeric_property
from tremorlake.plans.transform import rebuild_with_inferred_schema
from tremorlake.schemas import PROCESSED_SCHEMA, WEATHER_RECORD_SCHEMA
from tremorlake.sources.landing import read_landing, write_landing
from tremorlake.sources.schema_store import update_schema
from tremorlake.sources.weather_store import write_weather


@pytest.fixture
def build(spark, lake):
    write_weather(
        make_df(spark, [weather_record()], WEATHER_RECORD_SCHEMA), lake.weather
    )

    def land_and_rebuild(*items, **options):
        write_landing(lines(spark, items), lake.landing)
        return rebuild_with_inferred_schema(spark, lake, **options).folder.read(spark)

    return land_and_rebuild


def test_new_field_is_added_to_catalog_and_type_widening_preserves_values(
    spark, lake, build
):
    def get_felt_type():
        return dict(spark.table(lake.processed.name).dtypes).get("felt")

    felt_types = []
    for event_id, extra_fields in zip(
        "abcd", [{}, {"felt": 3}, {"felt": 2.5e-9}, {"felt": "1e3"}], strict=True
    ):
        processed_df = build(feature(event_id, **extra_fields))
        felt_types.append(get_felt_type())
    assert felt_types == [None, "bigint", "double", "string"]
    assert processed_df.columns == [*PROCESSED_SCHEMA.names, "mag", "time", "felt"]
    felt_df = processed_df.select("id", get_numeric_property(processed_df, "felt"))
    assert bag(felt_df) == [("a", None), ("b", 3.0), ("c", 2.5e-9), ("d", None)]


def test_schema_update_reads_only_new_files_and_never_drops_or_narrows_fields(
    spark, lake, monkeypatch
):
    def run_schema_update():
        landing_df = read_landing(spark, lake.landing)
        read_paths = []
        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrameReader,
                "text",
                lambda self, paths: read_paths.extend(paths)
                or original_text(self, paths),
            )
            field_types = update_schema(landing_df, lake.schemas, ["properties"]).kinds(
                "properties"
            )
        return {name: field_type.name for name, field_type in field_types.items()}, len(
            read_paths
        )

    original_text = DataFrameReader.text
    write_landing(
        lines(
            spark, ['{"properties": {"a": 1.5, "gone": true, "big": 9007199254740993}}']
        ),
        lake.landing,
    )
    initial_types, _ = run_schema_update()
    assert initial_types == {"a": "FRACTION", "big": "TEXT", "gone": "TEXT"}
    write_landing(
        lines(
            spark,
            ['{"properties": {"a": 1, "new": null}}', '{"properties": {"cut": 1}'],
        ),
        lake.landing,
    )
    assert [run_schema_update(), run_schema_update()] == [
        (initial_types | {"new": "WHOLE"}, count) for count in (1, 0)
    ]


def test_handles_unusual_field_names_type_mismatches_and_malformed_lines(
    spark, lake, build
):
    unusual_fields = {
        "Mag": 7,
        "latitude": 1,
        "a.b `c`": [1],
        "": {"x": None},
        "é": False,
        "magType": "ml",
        "nothing": None,
    }
    mistyped_event = feature(7.0, position=("20.123", 10.456), mag="1.50", place=["x"])
    mistyped_event["properties"]["time"] = f"{ms('2024-01-15 10:00')}.9"
    duplicate_keys_line = json.dumps(feature("twice", nested={"k": 1})).replace(
        '{"k": 1}', '{"k": 1, "k": 2}, "mag": 4'
    )
    malformed_lines = [
        "{cut",
        "[]",
        '{"properties": 1, "geometry": "x"}',
        json.dumps(feature("trailing")) + "{}",
    ]
    mistyped_weather = weather_record(position=("1", "2"), wind_speed_10m="3")
    Path(lake.weather.path, "other.json").write_text(json.dumps(mistyped_weather))
    processed_df = build(
        feature("odd", **unusual_fields),
        mistyped_event,
        duplicate_keys_line,
        feature("far", position=(1, 2)),
        *malformed_lines,
    )
    assert bag(processed_df, "id", "magnitude", "location", "wind_speed_10m") == [
        ("7.0", 1.5, '["x"]', 1.0),
        ("far", 1.21, None, 3.0),
        ("odd", 1.21, None, 1.0),
        ("twice", 4.0, None, 1.0),
    ]
    row = (
        processed_df.filter("id = 'odd'")
        .select(
            property_names(processed_df),
            get_numeric_property(processed_df, "Mag"),
            "magType",
        )
        .first()
    )
    assert row == (
        sorted([*unusual_fields.keys() - {"nothing"}, "mag", "time"]),
        7.0,
        "ml",
    )


def test_fields_over_limit_are_preserved_in_overflow_column(build):
    extra_fields = {f"m{i:02}": i for i in range(50)}
    processed_df = build(
        feature("plain"), feature("swollen", **extra_fields), max_members=10
    )
    assert len(processed_df.columns) <= len(PROCESSED_SCHEMA) + 10
    actual = bag(
        processed_df.select(
            "id",
            get_numeric_property(processed_df, "m49"),
            property_names(processed_df),
        )
    )
    assert actual == [
        ("plain", None, ["mag", "time"]),
        ("swollen", 49.0, [*extra_fields, "mag", "time"]),
    ]
