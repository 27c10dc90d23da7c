"""Monitoring reports on feed deliveries and their weather coverage."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    first,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    schema_of_variant,
    some,
    struct,
    translate,
    try_parse_json,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tremorlake.functions.events import (
    enrichment_key,
    event_date,
    event_time,
    has_time,
    is_older_than_yesterday,
)
from tremorlake.functions.json_values import is_json_object
from tremorlake.functions.times import HOUR, time_bucket, utc_date
from tremorlake.operators.ingest import parse_responses
from tremorlake.operators.keyed import join_null_safe, union_all
from tremorlake.operators.running import (
    exact_quantiles,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tremorlake.operators.transform import (
    CELL_DAY_KEYS,
    QUAKE_COLUMNS,
    WEATHER_COLUMNS,
    compute_join_fanout,
    prepare_quakes_for_join,
    prepare_weather_for_join,
)
from tremorlake.schemas import TEXT, record
from tremorlake.scratch import materialize

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def feed_coverage_gaps(responses: DataFrame) -> DataFrame:
    """Return the intervals between each feed's first and last requested time that no readable response covers."""
    start = col("start_time")
    end = col("end_time")
    requests = parse_responses(responses.filter(start < end))
    windows = materialize(
        requests.select("feed_id", start, end, col("readable").alias("covers"))
    )
    # Add zero-length sentinel windows at both ends so that leading and trailing gaps are detected too.
    boundaries = windows.groupBy("feed_id").agg(
        explode(array(F.min(start), F.max(end))).alias("start_time")
    )
    return find_coverage_gaps(
        union_all(
            [
                windows.filter("covers").drop("covers"),
                boundaries.withColumn("end_time", start),
            ]
        )
    )


def find_coverage_gaps(windows: DataFrame) -> DataFrame:
    """Return the uncovered intervals between the ``start_time`` to ``end_time`` windows of each ``feed_id``."""
    start = col("start_time")
    end = col("end_time")
    longest_windows = windows.groupBy("feed_id", start).agg(
        F.max(end).alias("end_time")
    )
    bucketed = longest_windows.withColumn("block", time_bucket(start, HOUR))
    with_gap_start = with_running_aggregates(
        bucketed, ["feed_id"], ["start_time"], gap_start=running_max(end)
    )
    gap_seconds = floor((unix_micros(start) - unix_micros("gap_start")) / 1_000_000)
    return with_gap_start.filter(start > col("gap_start")).select(
        "feed_id", "gap_start", start.alias("gap_end"), gap_seconds.alias("gap_seconds")
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Report late deliveries, the number of past dates they affect, and delay quantiles in seconds per arrival date."""
    arrival_date = utc_date("arrived_at")
    arrivals = events.filter(has_time()).select(
        arrival_date.alias("arrival_date"),
        when(is_older_than_yesterday(arrival_date), event_date()).alias("late_date"),
        ((unix_micros("arrived_at") - unix_micros(event_time())) / 1_000_000).alias(
            "delay"
        ),
    )
    counts = arrivals.groupBy("arrival_date").agg(
        count("*").alias("deliveries"),
        count("late_date").alias("late_deliveries"),
        count_distinct("late_date").alias("late_dates"),
    )
    quantiles = {"median_delay": 0.5, "p95_delay": 0.95, "max_delay": 1.0}
    return counts.join(
        exact_quantiles(arrivals, ["arrival_date"], "delay", quantiles), "arrival_date"
    )


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Return each landed line with its zero-based ``position`` and ``file_number`` within its ``ingest_date``."""
    ingest_date = translate("folder", "/", "-").try_cast("date").alias("ingest_date")
    file_key = ["ingest_date", "file_path"]
    block = struct("file_path", "delivery_id.file_block_start").alias("block")
    block_lines = materialize(
        lines.select(ingest_date, "file_path", block, "delivery_id.row", "line")
    )
    file_number = (
        row_number().over(Window.partitionBy("ingest_date").orderBy("file_path")) - 1
    )
    files = (
        block_lines.select(*file_key).distinct().withColumn("file_number", file_number)
    )
    numbered_lines = with_running_aggregates(
        block_lines, ["ingest_date"], ["row"], position=running_sum(lit(1))
    )
    return numbered_lines.join(files, file_key).select(
        "ingest_date", "position", "file_number", "line"
    )


def _extract_field_types(text: str) -> list[dict[str, str]]:
    field_types = set()
    stack = [("", json.loads(text))]
    while stack:
        prefix, fields = stack.pop()
        for name, value in fields.items():
            field_types.add((prefix + name, _JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                stack.append((f"{prefix}{name}.", value))
    return [{"path": path, "json_type": json_type} for path, json_type in field_types]


def schema_audit(lines: DataFrame) -> DataFrame:
    """List every field path in the well-formed lines with each observed JSON type, and flag type conflicts.

    Lines are grouped by schema first, so only one example per schema is traversed in Python.
    """
    line = col("line")
    seen_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    arrived_at = col("arrived_at")
    objects = lines.filter(is_json_object(line)).select(
        line, arrived_at.alias("first_seen"), arrived_at.alias("last_seen")
    )
    # A line that can't be parsed as a variant (too large, or with duplicate keys) is grouped by its raw text instead.
    by_schema = objects.groupBy(
        coalesce(schema_of_variant(try_parse_json(line)), line).alias("shape")
    )
    examples = by_schema.agg(
        count("*").alias("line_count"), *seen_aggs, first(line).alias("example")
    )

    @arrow_udf(ArrayType(record(path=TEXT, json_type=TEXT)))
    def extract_field_types_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_type = pa.list_(
            pa.struct({"path": pa.string(), "json_type": pa.string()})
        )
        for batch in batches:
            yield pa.array(
                [_extract_field_types(text) for text in batch.to_pylist()], arrow_type
            )

    by_path_and_type = examples.select(
        "*", inline(extract_field_types_udf("example"))
    ).groupBy("path", "json_type")
    totals = by_path_and_type.agg(F.sum("line_count").alias("line_count"), *seen_aggs)
    return totals.withColumn(
        "conflicting",
        expr("count_if(json_type != 'null') OVER (PARTITION BY path) > 1"),
    )


def weather_coverage_by_day(events: DataFrame, weather_records: DataFrame) -> DataFrame:
    """Count the deliveries per day that join to their own weather record, only to another event's, or to none.

    Both sides are unioned and aggregated by key and then by cell, which avoids running the join itself.
    """
    deliveries = col("deliveries")
    has_record = col("has_record")
    quakes = prepare_quakes_for_join(events).select(
        *CELL_DAY_KEYS, enrichment_key().alias("key"), lit(False).alias("is_record")
    )
    weather = prepare_weather_for_join(weather_records).select(
        *CELL_DAY_KEYS, "enrichment_key", lit(True).alias("is_record")
    )

    def sum_deliveries_if(condition: Column) -> Column:
        return F.sum(when(condition, deliveries).otherwise(0))

    by_key = quakes.union(weather).groupBy(*CELL_DAY_KEYS, "key")
    key_counts = by_key.agg(
        count_if(~col("is_record")).alias("deliveries"),
        some("is_record").alias("has_record"),
    )
    cell_counts = key_counts.groupBy(*CELL_DAY_KEYS).agg(
        F.sum(deliveries).alias("deliveries"),
        sum_deliveries_if(has_record).alias("own"),
        some(has_record).alias("has_record"),
    )
    by_day = cell_counts.filter(deliveries > 0).groupBy("quake_date")
    return by_day.agg(
        F.sum(deliveries).alias("deliveries"),
        F.sum("own").alias("with_own"),
        (sum_deliveries_if(has_record) - F.sum("own")).alias("with_borrowed"),
        sum_deliveries_if(~has_record).alias("without_weather"),
    )


def find_weather_join_misses(
    events: DataFrame, weather_records: DataFrame
) -> DataFrame:
    """Return deliveries whose enrichment key has a weather record that fails to join, with the first applicable cause.

    Enrichment never retries these deliveries, so they lack their weather until the record is repaired.
    """
    quakes = prepare_quakes_for_join(events).withColumn(
        "enrichment_key", enrichment_key()
    )
    valid_weather = prepare_weather_for_join(weather_records).select(
        "enrichment_key", "weather_latitude", "weather_longitude", "weather_date"
    )
    stored_weather = weather_records.select("enrichment_key").join(
        valid_weather, "enrichment_key", "left"
    )
    same_cell = (col("latitude") == col("weather_latitude")) & (
        col("longitude") == col("weather_longitude")
    )
    cause = (
        when(col("weather_date").isNull(), "unusable_record")
        .when(~same_cell, "other_cell")
        .when(col("quake_date") != col("weather_date"), "other_day")
    )
    joined = join_null_safe(quakes, stored_weather, ["enrichment_key"])
    return joined.select(
        "delivery_id", "enrichment_key", *CELL_DAY_KEYS, cause.alias("cause")
    ).dropna(subset="cause")


def orphan_weather_records(
    weather_records: DataFrame, *event_dfs: DataFrame
) -> DataFrame:
    """Return the weather records whose enrichment key matches no event in any of ``event_dfs``."""
    timestamped_dfs = [
        events.filter(col("time_ms").isNotNull()) for events in event_dfs
    ]
    event_keys = union_all(
        [
            events.select(enrichment_key().alias("enrichment_key"))
            for events in timestamped_dfs
        ]
    ).distinct()
    orphans = weather_records.join(event_keys, "enrichment_key", "left_anti")
    return orphans.select(
        "enrichment_key", "written_at", "quake_time", "latitude", "longitude"
    )


def join_fanout(events: DataFrame, weather_records: DataFrame) -> DataFrame:
    """Return the cell-days where multiple weather records cause join fan-out, with their share of all joined rows."""
    event_count = count_distinct("id").alias("events")
    fanout = materialize(
        compute_join_fanout(
            prepare_quakes_for_join(events),
            prepare_weather_for_join(weather_records),
            event_count,
        )
    )
    total_rows = fanout.select(F.sum("joined_rows")).scalar()
    return fanout.filter(col("records") > 1).withColumn(
        "share", col("joined_rows") / total_rows
    )


def changed_dates(
    quakes: DataFrame, weather: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compare the stored layer with a rebuild, returning ``rows_before``, ``rows_after`` and ``rewritten`` per date.

    A date's checksum is the sum of event hash times weather hash over its joined rows. Per cell and day this factors
    into a product of two sums, so it can be computed without running the join, and it also detects changed values.
    """
    quake_hash, weather_hash = (
        pmod(xxhash64(*columns), lit(1 << 31)) + 1
        for columns in (QUAKE_COLUMNS, WEATHER_COLUMNS)
    )
    hash_sums = [
        F.sum(when(condition, row_hash).cast("decimal(12, 0)")).alias(name)
        for name, condition, row_hash in (
            ("quakes", col("is_quake"), quake_hash),
            ("weather", ~col("is_quake"), weather_hash),
        )
    ]
    before = stored.groupBy("quake_date").agg(
        count("*").alias("rows_before"),
        F.sum((quake_hash * weather_hash).cast("decimal(28, 0)")).alias("sum_before"),
    )
    after = (
        compute_join_fanout(quakes, weather, *hash_sums)
        .groupBy("quake_date")
        .agg(
            F.sum("joined_rows").alias("rows_after"),
            F.sum(col("quakes") * col("weather")).alias("sum_after"),
        )
    )
    row_counts = [
        zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    ]
    checksum_differs = ~F.max("sum_before").eqNullSafe(F.max("sum_after"))
    return (
        union_all([before, after])
        .groupBy("quake_date")
        .agg(*row_counts, checksum_differs.alias("rewritten"))
    )
