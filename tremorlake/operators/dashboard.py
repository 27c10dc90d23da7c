"""Dashboard panel queries. All gold rows are counted, including duplicates; the default range is the last 30 days."""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from tremorlake.functions.events import has_position, magnitude_label
from tremorlake.functions.times import DAY, TimeRange, lookback_bounds, time_bucket
from tremorlake.operators.keyed import union_all
from tremorlake.schemas import EVENT_KEY_COLUMNS, TEXT, record
from tremorlake.sources.literals import create_small_df

PANEL_COLUMNS = ("latitude", "longitude", "magnitude", "quake_time", "temperature_2m")
ZOOM_WIDTHS_MINUTES = (15, 60, 360, 1440, 10080)


def filter_by_time_range(
    gold: DataFrame, time_range: TimeRange | None = None
) -> DataFrame:
    return gold.filter((time_range or lookback_bounds()).contains("quake_time"))


def event_geomap(gold: DataFrame, time_range: TimeRange | None = None) -> DataFrame:
    """Return the position, magnitude and time of each map marker. Position is required; magnitude may be null."""
    with_position = filter_by_time_range(gold, time_range).filter(has_position())
    return with_position.select("latitude", "longitude", "magnitude", "quake_time")


def avg_magnitude_over_time(
    gold: DataFrame, time_range: TimeRange | None = None
) -> DataFrame:
    """Return the mean magnitude for each UTC day that has rows, sorted by day."""
    by_day = filter_by_time_range(gold, time_range).groupBy(
        time_bucket("quake_time", DAY).alias("quake_day")
    )
    return by_day.agg(avg("magnitude").alias("avg_magnitude")).orderBy("quake_day")


def magnitude_distribution(
    gold: DataFrame, time_range: TimeRange | None = None, binned: bool = False
) -> DataFrame:
    """Count rows per magnitude, sorted ascending with nulls last and labelled to one decimal place.

    By default rows are grouped by exact magnitude, so 1.21 and 1.24 give two bars labelled 1.2. With ``binned``
    they are grouped by label into a single bar.
    """
    magnitude = col("magnitude")
    counts = (
        filter_by_time_range(gold, time_range)
        .groupBy(magnitude)
        .agg(count("*").alias("quake_count"))
    )
    label = magnitude_label(magnitude).alias("magnitude")
    if binned:
        return (
            counts.groupBy(label)
            .agg(F.sum("quake_count").alias("quake_count"))
            .orderBy(magnitude.asc_nulls_last())
        )
    return counts.orderBy(magnitude.asc_nulls_last()).select(label, "quake_count")


def temperature_vs_magnitude(
    gold: DataFrame, time_range: TimeRange | None = None
) -> DataFrame:
    """Return non-null temperature and magnitude pairs, sorted by descending temperature and then by magnitude."""
    temperature = col("temperature_2m")
    magnitude = col("magnitude")
    pairs = filter_by_time_range(gold, time_range).filter(
        temperature.isNotNull() & magnitude.isNotNull()
    )
    # Salt the sort key with the partition id so duplicate pairs can span several tasks. The output order is unaffected.
    salted = pairs.select(temperature, magnitude, spark_partition_id().alias("origin"))
    return salted.orderBy(temperature.desc(), magnitude, "origin").drop("origin")


def daily_overview(gold: DataFrame, time_range: TimeRange | None = None) -> DataFrame:
    """Return the row count, mean magnitude and mean temperature per UTC day, sorted by day."""
    by_day = filter_by_time_range(gold, time_range).groupBy(
        time_bucket("quake_time", DAY).alias("quake_day")
    )
    return by_day.agg(
        count("*").alias("gold_rows"),
        avg("magnitude").alias("avg_magnitude"),
        avg("temperature_2m").alias("avg_temperature"),
    ).orderBy("quake_day")


def extend_to_previous_period(time_range: TimeRange) -> TimeRange:
    """Extend the range backwards to include the preceding period of equal length."""
    return TimeRange(
        time_range.start - (time_range.end - time_range.start), time_range.end
    )


def compare_periods(gold: DataFrame, time_range: TimeRange | None = None) -> DataFrame:
    """Return one summary row each for the ``current`` range and the end-exclusive ``previous`` period, even if empty."""
    current_range = time_range or lookback_bounds()
    period = (
        when(col("quake_time") >= current_range.start, "current")
        .otherwise("previous")
        .alias("period")
    )
    period_rows = filter_by_time_range(
        gold, extend_to_previous_period(current_range)
    ).select(period, *EVENT_KEY_COLUMNS, "magnitude", "temperature_2m")
    # Placeholder rows keep empty periods in the result; their quake_time is null, so they aren't counted.
    placeholders = create_small_df(
        gold.sparkSession, [("current",), ("previous",)], record(period=TEXT)
    )
    period_stats = (
        union_all([period_rows, placeholders])
        .groupBy("period")
        .agg(
            count("quake_time").alias("row_count"),
            count_distinct(*EVENT_KEY_COLUMNS).alias("event_count"),
            avg("magnitude").alias("avg_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            avg("temperature_2m").alias("avg_temperature"),
        )
    )
    num_days = ceil((current_range.end - current_range.start) / DAY)
    return period_stats.select(
        lit(current_range.end).alias("range_end"), lit(num_days).alias("days"), "*"
    )


def magnitude_by_time_bucket(
    gold: DataFrame, widths_minutes: Sequence[int] = ZOOM_WIDTHS_MINUTES
) -> DataFrame:
    """Return magnitude statistics per time bucket at every zoom level, rolled up from the smallest bucket width."""
    min_width = min(widths_minutes)
    if any(width % min_width for width in widths_minutes):
        raise ValueError("every width must be a multiple of the smallest")
    base_buckets = (
        gold.filter(col("quake_time").isNotNull())
        .groupBy(time_bucket("quake_time", timedelta(minutes=min_width)).alias("start"))
        .agg(
            count("*").alias("rows"),
            count("magnitude").alias("rated"),
            F.sum("magnitude").alias("total"),
            F.max("magnitude").alias("greatest"),
        )
    )
    width = col("width_minutes")
    zoom_levels = base_buckets.withColumn(
        "width_minutes", explode(lit(list(widths_minutes)))
    )
    return zoom_levels.groupBy(
        width, time_bucket("start", width * 60).alias("bucket_start")
    ).agg(
        F.sum("rows").alias("quake_count"),
        try_divide(F.sum("total"), F.sum("rated")).alias("avg_magnitude"),
        F.max("greatest").alias("max_magnitude"),
    )
