"""Build the processed layer from the raw events and the weather store."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tremorlake.lake import Lake
from tremorlake.operators import transform
from tremorlake.operators.ingest import parse_event_lines
from tremorlake.operators.learned_schema import (
    MAX_FIELDS,
    read_events_with_schema,
    read_weather_with_schema,
)
from tremorlake.operators.monitoring import changed_dates
from tremorlake.schemas import PROCESSED_SCHEMA
from tremorlake.scratch import materialize, temporary_results
from tremorlake.sources.folder import Dates, is_in_dates
from tremorlake.sources.landing import read_landing
from tremorlake.sources.literals import create_small_df
from tremorlake.sources.schema_store import update_schema
from tremorlake.sources.tables import Table, write_processed
from tremorlake.sources.weather_store import read_weather, read_weather_lines
from tremorlake.together import map_concurrently

log = logging.getLogger(__name__)


def read_inputs(spark: SparkSession, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Read all landed events and all weather records."""
    if not lake.weather.exists(spark):
        log.warning(
            "there is no weather store at %s, so no event will find its weather",
            lake.weather.path,
        )
    return parse_event_lines(read_landing(spark, lake.landing)), read_weather(
        spark, lake.weather
    )


def _materialize_join_inputs(
    events: DataFrame, records: DataFrame, *passthrough_columns: str
) -> list[DataFrame]:
    """Materialize a narrow projection of both join inputs. The joins scan each twice, so this avoids reparsing JSON."""
    join_inputs = transform.prepare_quakes_for_join(
        events, *passthrough_columns
    ), transform.prepare_weather_for_join(records)
    return map_concurrently(events.sparkSession, materialize, join_inputs)


def rebuild_processed(
    events: DataFrame, records: DataFrame, table: Table, one_per_event: bool = False
) -> None:
    """Overwrite the processed layer with events joined to weather records on cell and day.

    All matches are kept by default; ``one_per_event`` keeps one row per id and time. Table columns beyond the fourteen
    in ``PROCESSED_SCHEMA`` are populated from the events' ``properties`` struct.
    """
    extra_fields = table.folder.schema.fields[len(PROCESSED_SCHEMA) :]
    extra_columns = [
        col("properties")[field.name].alias(field.name, metadata=field.metadata)
        for field in extra_fields
    ]
    passthrough_columns = ["properties"] if extra_fields else []
    with temporary_results(events.sparkSession):
        join_inputs = _materialize_join_inputs(events, records, *passthrough_columns)
        joined = (
            transform.join_one_per_event(*join_inputs, *passthrough_columns)
            if one_per_event
            else transform.join_cell_day(*join_inputs)
        )
        write_processed(
            transform.cast_to_processed_schema(joined, *extra_columns), table
        )


def rebuild_with_inferred_schema(
    spark: SparkSession,
    lake: Lake,
    one_per_event: bool = False,
    max_members: int = MAX_FIELDS,
) -> Table:
    """Rebuild and register the processed table with a column for every event property seen so far, and return it.

    The inferred event and weather schemas are stored in the lake and evolve as new files arrive. Properties beyond
    ``max_members`` go into a single map column, so no input line can add an unbounded number of columns.
    """
    event_lines = read_landing(spark, lake.landing)
    weather_lines = read_weather_lines(spark, lake.weather)
    schema_inputs = [
        (event_lines, f"{lake.schemas}/events", ("properties", "geometry")),
        (weather_lines, f"{lake.schemas}/weather", ()),
    ]
    event_schema, weather_schema = map_concurrently(
        spark, lambda args: update_schema(*args, max_members), schema_inputs
    )

    table_schema = StructType([*PROCESSED_SCHEMA, *event_schema.property_fields()])
    table = replace(
        lake.processed, folder=replace(lake.processed.folder, schema=table_schema)
    )
    events = read_events_with_schema(event_lines, event_schema)
    records = read_weather_with_schema(weather_lines, weather_schema)
    rebuild_processed(events, records, table, one_per_event)
    table.redefine(spark)
    return table


def rebuild_changed_dates(
    events: DataFrame, records: DataFrame, table: Table
) -> DataFrame:
    """Update an all-pairs processed layer by rewriting only the date partitions changed by new events or readings.

    Each stored partition is compared with the checksum that a full rebuild would produce. This needs no state from
    earlier runs and repairs an interrupted one. Returns ``rows_before``, ``rows_after`` and ``rewritten`` per date.
    """
    with temporary_results(events.sparkSession):
        return rewrite_changed_dates(*_materialize_join_inputs(events, records), table)


def rewrite_changed_dates(
    quakes: DataFrame,
    weather: DataFrame,
    table: Table,
    candidate_dates: Dates | None = None,
) -> DataFrame:
    """Like ``rebuild_changed_dates``, but for join inputs that are already prepared and materialized.

    If ``candidate_dates`` is given, the inputs need to contain only those dates.
    """
    spark = quakes.sparkSession
    table.folder.recover(spark)
    comparison = changed_dates(
        quakes, weather, table.folder.read(spark, candidate_dates)
    )
    date_stats = comparison.collect()
    stale_dates = {row.quake_date for row in date_stats if row.rewritten}
    if stale_dates:
        joined = transform.join_cell_day(
            *[
                df.filter(is_in_dates("quake_date", stale_dates))
                for df in (quakes, weather)
            ]
        )
        empty_dates = [row.quake_date for row in date_stats if not row.rows_after]
        table.folder.overwrite_dates(
            transform.cast_to_processed_schema(joined), empty_dates
        )
    log.info("rewrote %d of %d dates", len(stale_dates), len(date_stats))
    return create_small_df(spark, date_stats, comparison.schema)
