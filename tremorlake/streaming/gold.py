"""Publish processed rows to gold as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tremorlake.operators.keyed import semi_join_null_safe
from tremorlake.operators.publish import get_new_distinct_rows, project_gold
from tremorlake.schemas import EVENT_KEY_COLUMNS
from tremorlake.sources.folder import collect_distinct_dates
from tremorlake.sources.tables import Table, append_gold
from tremorlake.streaming.batches import StreamConfig, start_foreach_batch


def stream_publish(
    processed_df: DataFrame, gold: Table, schedule: StreamConfig
) -> StreamingQuery:
    """Append rows that are not already in gold. The gold table is the only state, so replays are idempotent."""

    def publish_batch(batch_df: DataFrame, _: str) -> None:
        spark = batch_df.sparkSession
        gold.folder.recover(spark)
        # Duplicates share a date and key, so read only the batch's partitions and shuffle only its keys.
        existing_df = gold.folder.read(
            spark, collect_distinct_dates(batch_df, "quake_date")
        )
        append_gold(
            get_new_distinct_rows(
                batch_df, semi_join_null_safe(existing_df, batch_df, EVENT_KEY_COLUMNS)
            ),
            gold,
        )

    return start_foreach_batch(project_gold(processed_df), publish_batch, schedule)
