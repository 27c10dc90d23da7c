"""Magnitude and weather statistics computed from the gold table."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    covar_pop,
    date_add,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    stddev,
    stddev_pop,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from tremorlake.functions.events import has_event_key
from tremorlake.functions.times import DAY, TimeRange, midnight, utc_date
from tremorlake.operators.dashboard import filter_by_time_range
from tremorlake.operators.keyed import join_null_safe, union_all
from tremorlake.operators.running import exact_quantiles, mean_rank, value_ranks
from tremorlake.schemas import EVENT_KEY_COLUMNS, GOLD_SCHEMA, MEASURES
from tremorlake.scratch import materialize

TRAILING_DAYS = 7
BAND_DEGREES = 5
PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _explode_group_keys(df: DataFrame, values: Column, column_name: str) -> DataFrame:
    """Return one row per array element. Union the result with an aggregation's input to include empty groups."""
    return df.sparkSession.range(1).select(explode(values).alias(column_name))


def rolling_trend(
    gold: DataFrame, first_day: date, last_day: date, trailing_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute the daily and trailing-window event count and mean magnitude for every day in the range."""
    time = col("quake_time")
    start = midnight(first_day) - timedelta(days=trailing_days - 1)
    end = midnight(last_day) + DAY
    in_range = gold.filter(has_event_key() & (time >= start) & (time < end))
    events = in_range.groupBy(*EVENT_KEY_COLUMNS).agg(
        F.max("magnitude").alias("magnitude")
    )
    daily_totals = events.groupBy(utc_date(time).alias("day")).agg(
        count("*").alias("events"),
        count("magnitude").alias("rated"),
        F.sum("magnitude").alias("total"),
    )
    # Replicate each day's totals into every trailing window that includes that day.
    exploded = daily_totals.withColumn("age", explode(lit(list(range(trailing_days)))))
    date_spine = _explode_group_keys(
        gold, sequence(lit(first_day), lit(last_day)), "quake_day"
    )
    window_rows = union_all(
        [exploded.withColumn("quake_day", date_add("day", "age")), date_spine]
    )

    def build_aggregates(condition: Column, suffix: str) -> list[Column]:
        event_count, magnitude_count, magnitude_sum = (
            F.sum(when(condition, col(name))) for name in ("events", "rated", "total")
        )
        return [
            zeroifnull(event_count).alias(f"events{suffix}"),
            try_divide(magnitude_sum, magnitude_count).alias(f"avg_magnitude{suffix}"),
        ]

    by_day = window_rows.filter(col("quake_day").between(first_day, last_day)).groupBy(
        "quake_day"
    )
    return by_day.agg(
        *build_aggregates(col("age") == 0, ""),
        *build_aggregates(lit(True), f"_{trailing_days}d"),
    ).orderBy("quake_day")


def magnitude_by_temperature_band(
    gold: DataFrame, time_range: TimeRange | None = None
) -> DataFrame:
    """Compute magnitude statistics, including exact quantiles, for each five-degree temperature band."""
    magnitude = col("magnitude")
    temperature = col("temperature_2m")
    valid = filter_by_time_range(gold, time_range).filter(
        temperature.isNotNull() & magnitude.isNotNull()
    )
    banded = valid.withColumn(
        "band_start", floor(temperature / BAND_DEGREES) * BAND_DEGREES
    )
    moments = banded.groupBy("band_start").agg(
        count("*").alias("row_count"),
        avg(magnitude).alias("avg_magnitude"),
        stddev(magnitude).alias("stddev_magnitude"),
    )
    quantiles = {"median_magnitude": 0.5, "p90_magnitude": 0.9, "max_magnitude": 1.0}
    band_stats = moments.join(
        exact_quantiles(banded, ["band_start"], "magnitude", quantiles), "band_start"
    )
    columns = (
        "band_start",
        "row_count",
        "avg_magnitude",
        *quantiles,
        "stddev_magnitude",
    )
    return band_stats.select(*columns).orderBy("band_start")


def _safe_correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    On a constant column, ``corr`` would fail or amplify floating-point error.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def weather_magnitude_correlation(
    gold: DataFrame, time_range: TimeRange | None = None
) -> DataFrame:
    """Compute Pearson and Spearman correlations of magnitude with each measure, over the distinct rows in range."""
    with_magnitude = filter_by_time_range(gold, time_range).filter(
        col("magnitude").isNotNull()
    )
    deduplicated = materialize(
        with_magnitude.select(*GOLD_SCHEMA.names)
        .distinct()
        .select("magnitude", *MEASURES)
    )
    pairs = deduplicated.unpivot(
        "magnitude", list(MEASURES), "measure", "reading"
    ).filter(col("reading").isNotNull())
    ranked = pairs
    for name in ("magnitude", "reading"):
        ranks = value_ranks(pairs, ["measure"], name).select(
            "measure", name, mean_rank().alias(f"{name}_rank")
        )
        ranked = join_null_safe(ranked, ranks, ["measure", name])
    by_measure = union_all(
        [ranked, _explode_group_keys(gold, lit(list(MEASURES)), "measure")]
    ).groupBy("measure")
    return by_measure.agg(
        count("reading").alias("pairs"),
        _safe_correlation("magnitude", "reading").alias("pearson"),
        _safe_correlation("magnitude_rank", "reading_rank").alias("spearman"),
    )


def _aggregate_by_day(gold: DataFrame, *aggregates: Column) -> DataFrame:
    with_timestamp = gold.filter(col("quake_time").isNotNull())
    return with_timestamp.groupBy(utc_date("quake_time").alias("quake_day")).agg(
        *aggregates
    )


def approx_quantiles(
    gold: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of magnitude and each measure, using one mergeable sketch per day and column."""

    def summarize_column(name: str) -> Column:
        values = percentile_approx(
            name, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
        )
        return struct(count(name).alias("n"), values.alias("values")).alias(name)

    columns = ["magnitude", *MEASURES]
    summaries = _aggregate_by_day(gold, *map(summarize_column, columns)).unpivot(
        "quake_day", columns, "measure", "summary"
    )
    exploded = summaries.select(
        "*", posexplode("summary.values").alias("index", "value")
    )
    percentile = get(lit(list(percentiles)), "index").alias("percent")
    return exploded.select("quake_day", "measure", percentile, "summary.n", "value")


def daily_event_sketches(gold: DataFrame) -> DataFrame:
    """Compute each day's exact ``row_count`` and a HyperLogLog ``sketch`` of event ids, mergeable across days."""
    # HLL sketches ignore empty strings, which are valid ids here, so prefix every id.
    sketch = hll_sketch_agg(concat(lit("id:"), "id"), _SKETCH_BITS)
    return _aggregate_by_day(
        gold, count("*").alias("row_count"), sketch.alias("sketch")
    )


def _count_estimate_columns() -> list[Column]:
    approx_events = hll_sketch_estimate(
        hll_union_agg("sketch", allowDifferentLgConfigK=True)
    )
    return [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        approx_events.alias("approx_events"),
    ]


def estimate_events_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the row count and approximate distinct event count for a date range, from ``daily_event_sketches``."""
    return sketches.filter(col("quake_day").between(first_day, last_day)).agg(
        *_count_estimate_columns()
    )


def estimate_events_per_period(sketches: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct event counts per day, per month and overall."""
    day = col("quake_day").cast("string")
    periods = {"day": day, "month": substring_index(day, "-", 2), "all": lit("all")}
    unpivoted = sketches.withColumns(periods).unpivot(
        ["row_count", "sketch"], list(periods), "level", "period"
    )
    return unpivoted.groupBy("level", "period").agg(*_count_estimate_columns())
