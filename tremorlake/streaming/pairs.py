"""Incrementally join the event and weather streams on cell and day.

Either side can arrive arbitrarily late, so state can never be evicted. A stream-stream join would keep the full
history in its state store and skew an earthquake swarm onto a single task. Instead, earlier rows are stored in files
partitioned by date: each batch reads only its own partitions, and skewed cells are salted as in the batch join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructField, StructType

from tremorlake.operators.keyed import union_all, semi_join_null_safe
from tremorlake.operators.transform import (
    CELL_DAY_KEYS,
    join_cell_day,
    prepare_quakes_for_join,
    prepare_weather_for_join,
)
from tremorlake.schemas import LONG, MEASURES, PROCESSED_SCHEMA, TEXT
from tremorlake.scratch import materialize
from tremorlake.sources.folder import FileTable, collect_distinct_dates
from tremorlake.streaming.batches import StreamConfig, start_foreach_batch

_QUAKE_COLUMNS = ("delivery_id", "id", "quake_time", "magnitude")
_WEATHER_COLUMNS = ("enrichment_key", "weather_time", *MEASURES)


def pairs_table(path: str, delivery_id_type: DataType = LONG) -> FileTable:
    fields = [
        field
        for field in PROCESSED_SCHEMA
        if field.name in (*CELL_DAY_KEYS, *_QUAKE_COLUMNS, *_WEATHER_COLUMNS)
    ]
    key_fields = [
        StructField("delivery_id", delivery_id_type),
        StructField("enrichment_key", TEXT),
    ]
    return FileTable(path, StructType([*key_fields, *fields]), "quake_date")


def stream_pairs(
    events_df: DataFrame,
    weather_df: DataFrame,
    output_table: FileTable,
    state_path: str,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Append each matching delivery and weather record pair exactly once, in the batch where the later side arrives."""
    combined_df = union_all(
        [
            prepare_quakes_for_join(events_df).select(
                *CELL_DAY_KEYS, *_QUAKE_COLUMNS, lit(True).alias("is_quake")
            ),
            prepare_weather_for_join(weather_df).select(
                *CELL_DAY_KEYS, *_WEATHER_COLUMNS, lit(False).alias("is_quake")
            ),
        ]
    )
    state_table = FileTable(state_path, combined_df.schema, "quake_date")

    def join_quakes_to_weather(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        quakes_df = left_df.filter("is_quake").select(*CELL_DAY_KEYS, *_QUAKE_COLUMNS)
        return join_cell_day(
            quakes_df,
            right_df.filter(~col("is_quake")).select(*CELL_DAY_KEYS, *_WEATHER_COLUMNS),
        )

    def join_batch(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        dates = collect_distinct_dates(batch_df, "quake_date")
        # Scan the state partitions for this batch once, keeping only the join keys present in the batch.
        state_df = materialize(
            semi_join_null_safe(state_table.read(spark, dates), batch_df, CELL_DAY_KEYS)
        )
        # Commit the output before the state, so a replay that recomputes it never finds this batch in the state.
        output_table.append(
            join_quakes_to_weather(
                batch_df, state_df.unionByName(batch_df)
            ).unionByName(join_quakes_to_weather(state_df, batch_df)),
            batch_id,
        )
        state_table.append(batch_df, batch_id)
        state_table.merge_small_files(spark, dates)

    return start_foreach_batch(combined_df, join_batch, schedule)
