"""Write dashboard results, exports and summary tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tremorlake.functions.events import event_time
from tremorlake.functions.times import TimeRange, lookback_bounds
from tremorlake.operators import dashboard
from tremorlake.operators.history import current_versions
from tremorlake.operators.keyed import union_all
from tremorlake.operators.statistics import daily_event_sketches
from tremorlake.scratch import materialize, temporary_results
from tremorlake.sources.files import make_file_timestamp
from tremorlake.sources.folder import FileTable
from tremorlake.sources.results import export_result, read_result
from tremorlake.sources.tables import read_gold
from tremorlake.together import map_concurrently

log = logging.getLogger(__name__)

PANELS = {
    "geomap": dashboard.event_geomap,
    "trend": dashboard.avg_magnitude_over_time,
    "distribution": dashboard.magnitude_distribution,
    "temperature": dashboard.temperature_vs_magnitude,
}


def refresh_dashboard(
    spark: SparkSession,
    gold_name: str,
    results_path: str,
    time_range: TimeRange | None = None,
    format: str = "csv",
) -> dict[str, DataFrame]:
    """Recompute every panel into ``<results_path>/<refresh timestamp>/<panel>`` and return the results by panel.

    Gold is scanned once, so the panels are consistent even during a concurrent publish. Earlier refreshes are retained.
    """
    time_range, output_dir = (
        time_range or lookback_bounds(),
        f"{results_path}/{make_file_timestamp()}",
    )
    with temporary_results(spark):
        gold_df = materialize(
            read_gold(spark, gold_name, time_range).select(*dashboard.PANEL_COLUMNS)
        )

        def export_panel(panel: str) -> DataFrame:
            result = PANELS[panel](gold_df, time_range)
            export_result(result, f"{output_dir}/{panel}", format)
            return read_result(spark, f"{output_dir}/{panel}", result.schema, format)

        panel_results = dict(
            zip(PANELS, map_concurrently(spark, export_panel, PANELS), strict=True)
        )
    log.info("stored the panels in %s", output_dir)
    return panel_results


def summarize_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and the minimum and maximum magnitude of each panel."""

    def summarize_panel(panel: str, df: DataFrame) -> DataFrame:
        magnitude = col(
            next(name for name in df.columns if name.endswith("magnitude"))
        ).cast("double")
        return df.agg(
            lit(panel).alias("panel"),
            count("*").alias("row_count"),
            F.min(magnitude).alias("min_magnitude"),
            F.max(magnitude).alias("max_magnitude"),
        )

    return union_all([summarize_panel(panel, df) for panel, df in panels.items()])


def export_gold(
    spark: SparkSession, gold_name: str, path: str, time_range: TimeRange | None = None
) -> DataFrame:
    """Export the gold rows in a time range as CSV to a new directory, then read the export back and return it."""
    df = read_gold(spark, gold_name, time_range or lookback_bounds())
    export_result(df, path)
    return read_result(spark, path, df.schema)


def _overwrite_and_read(df: DataFrame, path: str) -> DataFrame:
    table = FileTable(path, df.schema)
    table.overwrite(df)
    return table.read(df.sparkSession)


def write_current_versions(events: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the current version of every event, and return it."""
    value_columns = (
        "longitude",
        "latitude",
        "depth",
        "magnitude",
        "location",
        "status",
    )
    deliveries = events.select(
        "id",
        "delivery_id",
        "updated_ms",
        event_time().alias("event_time"),
        *value_columns,
    )
    return _overwrite_and_read(
        current_versions(deliveries, count("*").alias("deliveries")).drop("updated_ms"),
        path,
    )


def write_event_sketches(gold: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with a sketch of each day's events, and return it."""
    return _overwrite_and_read(daily_event_sketches(gold), path)
