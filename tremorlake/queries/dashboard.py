"""Dashboard queries. Where a query takes a ``time_range``, it defaults to the 30 days before the snapshot time."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tremorlake.functions.times import DAY, TimeRange, lookback_bounds
from tremorlake.operators import dashboard, maps, rankings, statistics
from tremorlake.operators.keyed import union_all
from tremorlake.plans import reports
from tremorlake.queries.replay import SNAPSHOT_TIME, get_or_create_lake
from tremorlake.sources.gold_folder import gold_file_table, filter_time_range
from tremorlake.sources.snapshot import Snapshot

LAST_30_DAYS = lookback_bounds(SNAPSHOT_TIME)
MONTH_WEEK_AND_DAY = (
    LAST_30_DAYS,
    lookback_bounds(SNAPSHOT_TIME, 7),
    lookback_bounds(datetime(2024, 1, 12, 12, tzinfo=UTC), 1),
)


def _register_gold_view(spark: SparkSession, data_dir: str) -> str:
    return Snapshot(spark, data_dir).view("gold_quakes")


def _read_gold(
    spark: SparkSession, data_dir: str, time_range: TimeRange | None = None
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    gold = snapshot.table("gold_quakes")
    if time_range and snapshot.is_partitioned("gold_quakes", "quake_date"):
        return filter_time_range(
            gold,
            time_range,
            gold_file_table(snapshot.path("gold_quakes")).bounds(spark),
        )
    return gold


def event_geomap(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Return event coordinates, magnitudes and times for the map panel."""
    return dashboard.event_geomap(_read_gold(spark, data_dir, time_range), time_range)


def avg_magnitude_over_time(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Return the daily average magnitude for the trend panel."""
    return dashboard.avg_magnitude_over_time(
        _read_gold(spark, data_dir, time_range), time_range
    )


def magnitude_distribution(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Count rows per exact magnitude for the bar chart."""
    return dashboard.magnitude_distribution(
        _read_gold(spark, data_dir, time_range), time_range
    )


def magnitude_distribution_binned(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Count rows per 0.1-magnitude bin for the histogram."""
    return dashboard.magnitude_distribution(
        _read_gold(spark, data_dir, time_range), time_range, binned=True
    )


def temperature_vs_magnitude(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Return temperature and magnitude for the table panel, sorted by descending temperature."""
    return dashboard.temperature_vs_magnitude(
        _read_gold(spark, data_dir, time_range), time_range
    )


def dashboard_refresh_export(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Export all four panels as CSV and return a summary of each."""
    panels = reports.refresh_dashboard(
        spark,
        _register_gold_view(spark, data_dir),
        get_or_create_lake(spark).results,
        time_range,
    )
    return reports.summarize_panels(panels)


def export_gold_csv(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Export the gold rows as CSV and return the rows read back from the export."""
    return reports.export_gold(
        spark,
        _register_gold_view(spark, data_dir),
        f"{get_or_create_lake(spark).results}/gold",
        time_range,
    )


def magnitude_by_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate magnitudes into time buckets at five granularities, from 15 minutes to one week."""
    return dashboard.magnitude_by_time_bucket(_read_gold(spark, data_dir))


def magnitude_trend_rolling(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Return daily and 7-day rolling average magnitudes of deduplicated events, excluding the range's last day."""
    return statistics.rolling_trend(
        _read_gold(spark, data_dir),
        time_range.start.date(),
        time_range.end.date() - DAY,
    )


def geomap_grid_levels(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Aggregate map points into grid cells of 10, 1 and 0.1 degrees."""
    return maps.grid_levels(_read_gold(spark, data_dir, time_range), time_range)


def geomap_stratified_sample(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Sample up to 50 map markers per area, so that low-activity areas stay represented."""
    return maps.stratified_sample(_read_gold(spark, data_dir, time_range), time_range)


def most_recent_quakes(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the 100 most recent events."""
    return rankings.most_recent_quakes(_read_gold(spark, data_dir), now)


def strongest_quakes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest events per region, parsing the region from the location string."""
    return rankings.strongest_by_region(_read_gold(spark, data_dir))


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent locations in the gold table, with approximate row counts."""
    return rankings.busiest_locations(_read_gold(spark, data_dir))


def magnitude_by_temperature_band(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Compute magnitude statistics per five-degree temperature band."""
    return statistics.magnitude_by_temperature_band(
        _read_gold(spark, data_dir, time_range), time_range
    )


def weather_magnitude_correlation(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_30_DAYS
) -> DataFrame:
    """Compute the correlation of magnitude with temperature, humidity and wind speed."""
    return statistics.weather_magnitude_correlation(
        _read_gold(spark, data_dir, time_range), time_range
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of magnitude and the weather measures."""
    return statistics.approx_quantiles(_read_gold(spark, data_dir))


def approx_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily event sketches and use them to estimate event counts per day, per month and overall."""
    sketches = reports.write_event_sketches(
        _read_gold(spark, data_dir),
        f"{get_or_create_lake(spark).derived}/event_sketches",
    )
    return statistics.estimate_events_per_period(sketches)


def dashboard_period_comparison(
    spark: SparkSession,
    data_dir: str,
    time_ranges: Sequence[TimeRange] = MONTH_WEEK_AND_DAY,
) -> DataFrame:
    """Compare each time range with the preceding period of the same length."""
    range_pairs = (
        (time_range, dashboard.extend_to_previous_period(time_range))
        for time_range in time_ranges
    )
    return union_all(
        [
            dashboard.compare_periods(_read_gold(spark, data_dir, extended), current)
            for current, extended in range_pairs
        ]
    )
