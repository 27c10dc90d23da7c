"""Update the processed layer incrementally, so that cost scales with new data rather than the full history.

Each event or weather record is parsed and standardized once on arrival, then stored in a narrow Parquet table
partitioned by join date. A run reads only the dates in its batch, from both that table and the processed layer.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tremorlake.lake import Lake
from tremorlake.operators.ingest import parse_event_lines
from tremorlake.operators.keyed import (
    union_all,
    semi_join_null_safe,
    anti_join_null_safe,
)
from tremorlake.operators.transform import (
    CELL_DAY_KEYS,
    QUAKE_COLUMNS,
    WEATHER_COLUMNS,
    prepare_quakes_for_join,
    prepare_weather_for_join,
)
from tremorlake.plans.transform import rewrite_changed_dates
from tremorlake.schemas import TEXT
from tremorlake.scratch import materialize, temporary_results
from tremorlake.sources.folder import Dates, FileTable, collect_distinct_dates
from tremorlake.sources.landing import read_landing_stream
from tremorlake.sources.weather_store import read_weather_stream, list_weather_files
from tremorlake.streaming.batches import StreamConfig, start_foreach_batch


def process_incremental_batch(
    events: DataFrame, records: DataFrame, lake: Lake, batch_id: str
) -> DataFrame:
    """Update the all-pairs processed layer with events and weather records that no earlier call has received.

    If interrupted, retry with the same ``batch_id``. Returns ``rows_before``, ``rows_after`` and ``rewritten`` for each
    date in the batch that has joined rows.
    """
    with temporary_results(events.sparkSession):
        batch = materialize(
            _standardize_and_union(
                events, records.withColumn("file_name", lit(None).cast(TEXT))
            )
        )
        return _update_processed_layer(
            events.sparkSession, lake, *_persist_batch(batch, lake, batch_id)
        )


def process_new_files(spark: SparkSession, lake: Lake) -> None:
    """Update the all-pairs processed layer from raw and weather files that no earlier run has read.

    Spark's file source checkpoints the files it has read and replays an interrupted run. Use either this function or
    ``process_incremental_batch`` on a given lake, not both.
    """

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        standardized_table, dates = _persist_batch(batch, lake, batch_id)
        _delete_superseded_records(
            standardized_table, dates, list_weather_files(spark, lake.weather)
        )
        _update_processed_layer(spark, lake, standardized_table, dates)

    # Process all new files in one batch; a partial batch would leave a date with only some of its joined rows.
    stream_config = StreamConfig(f"{lake.checkpoints}/processed", every=None)
    events = parse_event_lines(
        read_landing_stream(spark, lake.landing, sys.maxsize, stream_config.checkpoint)
    )
    start_foreach_batch(
        _standardize_and_union(events, read_weather_stream(spark, lake.weather)),
        process_batch,
        stream_config,
    ).awaitTermination()


def _standardize_and_union(events: DataFrame, records: DataFrame) -> DataFrame:
    quakes = prepare_quakes_for_join(events).select(
        *QUAKE_COLUMNS, lit(True).alias("is_quake")
    )
    weather = (
        prepare_weather_for_join(records, "file_name")
        .drop("enrichment_key")
        .withColumn("is_quake", lit(False))
    )
    return union_all([quakes, weather])


def _persist_batch(
    batch: DataFrame, lake: Lake, batch_id: str
) -> tuple[FileTable, Dates]:
    """Append the batch idempotently to the standardized table, and return the table and the batch's dates.

    The generated ``delivery_id`` is only used to salt skewed join keys.
    """
    batch_with_ids = batch.withColumn("delivery_id", monotonically_increasing_id())
    standardized_table = FileTable(
        f"{lake.derived}/standardized", batch_with_ids.schema, "quake_date"
    )
    standardized_table.append(batch_with_ids, batch_id)
    return standardized_table, collect_distinct_dates(batch, "quake_date")


def _delete_superseded_records(
    standardized_table: FileTable, dates: Dates, current_files: DataFrame
) -> None:
    """Delete weather records whose source file has been replaced.

    A replaced file's records are re-ingested with the same timestamps, so the stale copies also fall on ``dates``.
    """
    spark = current_files.sparkSession
    is_quake = col("is_quake")
    source_files = (
        standardized_table.read(spark, dates)
        .filter(~is_quake)
        .select("quake_date", "file_name")
        .distinct()
    )
    if stale_dates := collect_distinct_dates(
        anti_join_null_safe(source_files, current_files, ["file_name"]), "quake_date"
    ):
        df = standardized_table.read(spark, stale_dates)
        standardized_table.rewrite(
            df.filter(is_quake).union(
                semi_join_null_safe(df.filter(~is_quake), current_files, ["file_name"])
            ),
            stale_dates,
        )


def _update_processed_layer(
    spark: SparkSession, lake: Lake, standardized_table: FileTable, dates: Dates
) -> DataFrame:
    df = standardized_table.read(spark, dates)
    is_quake = col("is_quake")
    quakes = df.filter(is_quake).select("delivery_id", *QUAKE_COLUMNS)
    weather = df.filter(~is_quake).select(*CELL_DAY_KEYS, *WEATHER_COLUMNS)
    return rewrite_changed_dates(quakes, weather, lake.processed, dates)
