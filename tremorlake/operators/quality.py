"""Data quality checks for the processed and gold layers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    every,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from tremorlake.functions.events import PLAUSIBLE_MAGNITUDE_RANGE, has_event_key
from tremorlake.functions.times import utc_date
from tremorlake.operators.keyed import join_null_safe
from tremorlake.schemas import DOUBLE, EVENT_KEY_COLUMNS, GOLD_SCHEMA, MEASURES

REQUIRED_COLUMNS = ("id", "quake_time", "latitude", "longitude")
EXPECTED_TYPES = dict.fromkeys(
    ("latitude", "longitude", "temperature_2m", "magnitude"), DOUBLE
)

# Physically possible value ranges, with inclusive bounds.
VALUE_LIMITS = {
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "magnitude": PLAUSIBLE_MAGNITUDE_RANGE,
    "temperature_2m": (-90, 60),
    "relative_humidity_2m": (0, 100),
    "wind_speed_10m": (0, 500),
}


class QualityError(Exception):
    """Raised when the data fails an enforced quality check."""


def find_mistyped_columns(
    schema: StructType, expected_types: Mapping[str, DataType] = EXPECTED_TYPES
) -> list[str]:
    """Return the columns that don't have their expected type. Raise ``QualityError`` if a column is missing."""
    if missing := [name for name in expected_types if name not in schema.names]:
        raise QualityError(f"missing columns: {', '.join(missing)}")
    return [
        name
        for name, data_type in expected_types.items()
        if schema[name].dataType != data_type
    ]


def _check_result(
    check_name: str, subject: str, value: Column, always_ok: bool = False
) -> Column:
    count = zeroifnull(value).cast("long")
    ok = lit(True) if always_ok else count == 0
    return struct(
        lit(check_name).alias("check_name"),
        lit(subject).alias("subject"),
        count.alias("value"),
        ok.alias("ok"),
    )


def _null_checks(columns: Sequence[str]) -> list[Column]:
    return [_check_result("nulls", name, F.sum(f"null_{name}")) for name in columns]


def _duplicate_check(keys: Sequence[str]) -> Column:
    return _check_result("duplicate_groups", ",".join(keys), count_if(col("rows") > 1))


def _type_checks(
    schema: StructType, expected_types: Mapping[str, DataType]
) -> list[Column]:
    mistyped = find_mistyped_columns(schema, expected_types)
    return [
        _check_result("type", name, lit(int(name in mistyped)))
        for name in expected_types
    ]


def _row_count_check() -> Column:
    return _check_result("row_count", "*", F.sum("rows"), always_ok=True)


def quality_report(
    df: DataFrame,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    keys: Sequence[str] = EVENT_KEY_COLUMNS,
    expected_types: Mapping[str, DataType] = EXPECTED_TYPES,
) -> DataFrame:
    """Report nulls per required column, duplicate key groups, type mismatches and the row count in a single scan."""
    type_checks = _type_checks(df.schema, expected_types)
    null_counts = [
        count_if(col(name).isNull()).alias(f"null_{name}") for name in required_columns
    ]
    key_stats = df.groupBy(*keys).agg(F.count("*").alias("rows"), *null_counts)
    checks = array(
        *_null_checks(required_columns),
        _duplicate_check(keys),
        *type_checks,
        _row_count_check(),
    )
    return key_stats.agg(checks.alias("findings")).select(inline("findings"))


def date_summary(df: DataFrame) -> DataFrame:
    """Return the row count, event count and time range for each date of the processed or gold layer."""
    return df.groupBy("quake_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("id").alias("event_count"),
        F.min("quake_time").alias("first_time"),
        F.max("quake_time").alias("last_time"),
    )


def duplicate_key_groups(processed: DataFrame) -> DataFrame:
    """Return each duplicate key with its cause: exact copies, event revisions, weather join fan-out, or the last two."""
    key_stats = processed.groupBy(*EVENT_KEY_COLUMNS).agg(
        F.count("*").alias("row_count"),
        count_distinct(struct("latitude", "longitude", "magnitude", "location")).alias(
            "event_versions"
        ),
        count_distinct(struct("weather_time", *MEASURES)).alias("weather_versions"),
    )
    is_revised = col("event_versions") > 1
    has_fanout = col("weather_versions") > 1
    cause = (
        when(is_revised & has_fanout, "both")
        .when(is_revised, "revisions")
        .when(has_fanout, "fan_out")
        .otherwise("copies")
    )
    return key_stats.filter(col("row_count") > 1).withColumn("cause", cause)


def reconcile(processed: DataFrame, gold: DataFrame) -> DataFrame:
    """Count, per date, the keys found in only one layer and the shared keys whose distinct rows match or differ."""
    combined = processed.select(*GOLD_SCHEMA.names, lit(False).alias("is_gold")).union(
        gold.select(*GOLD_SCHEMA.names, lit(True).alias("is_gold"))
    )
    in_processed = col("processed_rows") > 0
    in_gold = col("gold_rows") > 0
    row_counts = [F.sum(name).alias(name) for name in ("processed_rows", "gold_rows")]
    distinct_rows = combined.groupBy(*GOLD_SCHEMA.names).agg(
        count_if(~col("is_gold")).alias("processed_rows"),
        count_if("is_gold").alias("gold_rows"),
    )
    all_rows_match = every(in_processed & in_gold).alias("same")
    key_stats = distinct_rows.groupBy("quake_date", *EVENT_KEY_COLUMNS).agg(
        *row_counts, all_rows_match
    )
    return key_stats.groupBy("quake_date").agg(
        *row_counts,
        count_if(~in_gold).alias("only_processed"),
        count_if(~in_processed).alias("only_gold"),
        count_if("same").alias("same_keys"),
        count_if(in_processed & in_gold & ~col("same")).alias("changed_keys"),
    )


def column_profile(
    gold: DataFrame, limits: Mapping[str, tuple[float, float]] = VALUE_LIMITS
) -> DataFrame:
    """Profile each numeric column per date: null count, exact distinct count, min, max and out-of-range count."""
    column_name = col("column_name")
    value = col("value")
    count = col("count")
    value_counts = (
        gold.unpivot("quake_date", list(limits), "column_name", "value")
        .groupBy("quake_date", column_name, value)
        .count()
    )
    is_out_of_range = coalesce(
        *[
            when(column_name == column, ~value.between(*bounds))
            for column, bounds in limits.items()
        ]
    )
    return value_counts.groupBy("quake_date", column_name).agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(when(is_out_of_range, count).otherwise(0)).alias("out_of_range"),
    )


def duplicate_bias(gold: DataFrame) -> DataFrame:
    """Compare each day's mean magnitude over all rows, as shown on the dashboard, with the mean over distinct events."""
    magnitude = col("magnitude")
    row_count = col("rows")
    with_magnitude = gold.filter(has_event_key() & magnitude.isNotNull())
    versions = with_magnitude.groupBy(*EVENT_KEY_COLUMNS, magnitude).agg(
        F.count("*").alias("rows")
    )
    events = versions.groupBy(*EVENT_KEY_COLUMNS).agg(
        F.sum(row_count).alias("rows"),
        F.sum(magnitude * row_count).alias("row_total"),
        avg(magnitude).alias("magnitude"),
    )
    return events.groupBy(utc_date("quake_time").alias("quake_day")).agg(
        F.sum(row_count).alias("row_count"),
        F.count("*").alias("event_count"),
        (F.sum("row_total") / F.sum(row_count)).alias("row_mean"),
        avg(magnitude).alias("event_mean"),
        F.max(row_count).alias("max_rows_per_event"),
    )


def growth_by_date(counts_before: DataFrame, gold: DataFrame) -> DataFrame:
    """Summarize each date in ``gold`` alongside its previous row count, given as a ``count`` per ``quake_date``."""
    stats_after = gold.groupBy("quake_date").agg(
        F.count("*").alias("rows_after"),
        count_distinct("id").alias("event_count"),
        avg("magnitude").alias("avg_magnitude"),
        avg("temperature_2m").alias("avg_temperature"),
    )
    joined = join_null_safe(stats_after, counts_before, ["quake_date"], "left")
    return joined.select(
        "quake_date", zeroifnull("count").alias("rows_before"), *stats_after.columns[1:]
    )
