"""Shared streaming setup: checkpoints, triggers and ``foreachBatch`` handlers with at-least-once delivery."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tremorlake.scratch import materialize_with_metrics, temporary_results

BUFFER_INTERVAL = timedelta(seconds=60)


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger interval. ``every=None`` processes available data and then stops."""

    checkpoint: str
    every: timedelta | None = BUFFER_INTERVAL

    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": f"{self.every.total_seconds()} seconds"}
            if self.every
            else {"availableNow": True}
        )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[..., None],
    schedule: StreamConfig,
    output_mode: str = "append",
    totals: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch. A replayed batch has the same rows and ID.

    The batch is materialized first, so the handler can read it repeatedly in the stream's original session, where
    adaptive query execution stays enabled. Any ``totals`` are observed during that write and passed to the handler as
    keyword arguments.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_results(spark):
            materialized_df, metrics = materialize_with_metrics(
                batch_df, totals or {}, reader=spark
            )
            handler(materialized_df, f"{query_id}-{epoch_id}", **metrics)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", schedule.checkpoint
    )
    return writer.foreachBatch(process_batch).trigger(**schedule.trigger()).start()
