"""Helpers for building test data and comparing results."""

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake import schemas
from tremorlake.functions.times import as_utc
from tremorlake.operators.ingest import extract_event_fields
from tremorlake.sources.snapshot import TABLES

NOW = datetime(2024, 1, 31, tzinfo=UTC)
TODAY = NOW.date()

# Disable automatic broadcast joins, AQE skew join handling and AQE partition coalescing.
NO_AUTO_TUNING_CONF = {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def ms(text: str) -> int:
    return round(parse_utc(text).timestamp() * 1000)


def make_arrow_table(rows: Sequence[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def feature(
    id="a",
    time="2024-01-15 10:59:59.123",
    position=(20.123, 10.456),
    mag=1.21,
    **properties,
) -> dict:
    """Build a GeoJSON feature. ``position`` is (longitude, latitude); ``time`` is a string or epoch milliseconds."""
    time = ms(time) if isinstance(time, str) else time
    geometry = {"type": "Point", "coordinates": position and list(position)}
    return {
        "id": id,
        "properties": {"mag": mag, "time": time, **properties},
        "geometry": geometry,
    }


def deliveries(features: Sequence[Mapping]) -> list[dict]:
    return [
        {"delivery_id": index, "arrived_at": NOW, **item}
        for index, item in enumerate(features)
    ]


def events(spark: SparkSession, features: Sequence[Mapping]) -> DataFrame:
    return extract_event_fields(
        make_df(spark, deliveries(features), schemas.RAW_QUAKE_SCHEMA)
    )


def lines(
    spark: SparkSession, items: Sequence[Mapping | str], arrived_at: datetime = NOW
) -> DataFrame:
    raw_lines = [item if isinstance(item, str) else json.dumps(item) for item in items]
    rows = [
        {"line_id": index, "arrived_at": arrived_at, "line": line}
        for index, line in enumerate(raw_lines)
    ]
    return make_df(spark, rows, schemas.RAW_LINE_SCHEMA).withColumnRenamed(
        "line_id", "delivery_id"
    )


def hourly(
    times: Sequence[str | None],
    temperatures: Sequence[float | None] | None = None,
    **overrides,
) -> dict:
    """Build an hourly weather series in which each temperature defaults to its array index."""
    series = {name: [1.0] * len(times) for name in schemas.MEASURES}
    temperatures = (
        [float(index) for index in range(len(times))]
        if temperatures is None
        else temperatures
    )
    return {
        "time": list(times),
        **series,
        "temperature_2m": list(temperatures),
        **overrides,
    }


def make_archive_response(
    series: Mapping | None, position=(20.123, 10.456), day="2024-01-15", **columns
) -> dict:
    request = {
        "source": "archive",
        "longitude": position[0],
        "latitude": position[1],
        "start_date": parse_utc(day).date(),
    }
    return {
        "response_id": 1,
        "fetched_at": NOW,
        "http_status": 200,
        "hourly": series,
        **request,
        **columns,
    }


def weather_record(
    key="a_2024-01-15T10-59-59",
    time="2024-01-15T10:59:59",
    position=(20.123, 10.456),
    **columns,
) -> dict:
    coordinates = {"longitude": position[0], "latitude": position[1]}
    return {
        "enrichment_key": key,
        "quake_time": time,
        **coordinates,
        **dict.fromkeys(schemas.MEASURES, 1.0),
        **columns,
    }


def layer_row(id="a", time="2024-01-15 10:00:00", **columns) -> dict:
    """Build a row for the processed or gold layer."""
    timestamp = time and parse_utc(time)
    time_fields = {
        "quake_time": timestamp,
        "quake_date": timestamp and timestamp.date(),
        "weather_time": timestamp,
    }
    defaults = {
        "latitude": 10.46,
        "longitude": 20.12,
        "magnitude": 1.0,
        **dict.fromkeys(schemas.MEASURES, 1.0),
    }
    return {"id": id, **time_fields, **defaults, **columns}


def write_snapshot(directory: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLES[name]), directory / f"{name}.parquet"
        )
    return str(directory)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [table[name].to_pylist() for name in columns or table.column_names]
    return [
        tuple(as_utc(value) if isinstance(value, datetime) else value for value in row)
        for row in zip(*columns)
    ]


def bag(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, for order-independent comparison."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(tuples(result, *columns), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that columns and rows match, including duplicates, with a tolerance for floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    collect_rows = tuples if ordered else bag
    for actual_row, expected_row in zip(
        collect_rows(actual), collect_rows(expected, *actual.column_names), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else got == wanted
    )


def read_data_files(directory: str) -> dict[str, bytes]:
    """Return file contents by relative path, skipping hidden files and directories (``.`` or ``_`` prefix)."""
    paths = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    )
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith((".", "_")) for part in path.parts)
    )
    return {str(path): Path(directory, path).read_bytes() for path in visible_paths}


def executed_plan(result: DataFrame) -> str:
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def spark_work(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield metrics for the block, populated on exit: ``jobs`` (job count) and ``rows_read`` (input records)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = tracker.getJobIdsForGroup(job_group)
    # Long-running sessions evict skipped stages from the status store. They read no rows, so ignore them.
    stages = {
        stage
        for job in jobs
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    metrics.jobs, metrics.rows_read = len(jobs), sum(
        store.lastStageAttempt(stage).inputRecords() for stage in stages
    )


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing any cleanup in ``except Exception`` handlers."""


@contextmanager
def failing(
    owner: type, method: str, error: BaseException, call: int = 1, matching: str = ""
) -> Iterator[None]:
    """Patch a method to raise ``error`` on the ``call``-th call whose positional arguments contain ``matching``."""
    original, call_count = getattr(owner, method), 0

    def patched(self, *args, **kwargs):
        nonlocal call_count
        if matching in repr(args):
            call_count += 1
            if call_count == call:
                raise error
        return original(self, *args, **kwargs)

    setattr(owner, method, patched)
    try:
        yield
    finally:
        setattr(owner, method, original)
