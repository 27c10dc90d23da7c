"""Write incoming lines to the raw layer and monitor their data quality."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tremorlake.operators.ingest import landing_health
from tremorlake.schemas import LONG, TIMESTAMP, record
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.folder import FileTable
from tremorlake.sources.landing import write_landing
from tremorlake.streaming.batches import StreamConfig, start_foreach_batch

HEALTH_SCHEMA = record(
    arrival_hour=TIMESTAMP,
    lines=LONG,
    malformed=LONG,
    invalid=LONG,
    late=LONG,
    no_magnitude=LONG,
)


def stream_landing(
    lines_df: DataFrame, path: str, schedule: StreamConfig
) -> StreamingQuery:
    """Append each ``(delivery_id, arrived_at, line)`` to its arrival date partition exactly once, unparsed."""
    FileSystemClient(lines_df.sparkSession, path).make_folder(path)
    return start_foreach_batch(
        lines_df,
        lambda batch_df, batch_id: write_landing(batch_df, path, batch_id),
        schedule,
    )


def health_table(path: str) -> FileTable:
    return FileTable(path, HEALTH_SCHEMA)


def stream_landing_health(
    lines_df: DataFrame, table: FileTable, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain hourly data quality counts. The table has only one row per hour, so each batch overwrites it."""
    return start_foreach_batch(
        landing_health(lines_df),
        lambda hourly_df, _: table.overwrite(hourly_df),
        schedule,
        "complete",
    )
