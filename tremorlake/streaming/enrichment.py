"""Enrich events as they arrive."""

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tremorlake.operators.enrich import (
    LOOKUP_COLUMNS,
    WeatherService,
    filter_enrichable,
    match_weather,
    skip_enriched,
    weather_records,
)
from tremorlake.plans.enrich import make_stored_key_reader
from tremorlake.scratch import materialize
from tremorlake.sources.folder import FileTable
from tremorlake.sources.key_index import KeySpan
from tremorlake.sources.weather_store import write_weather
from tremorlake.streaming.batches import StreamConfig, start_foreach_batch


def stream_enrichment(
    events_df: DataFrame,
    service_factory: Callable[[date], WeatherService],
    store: FileTable,
    schedule: StreamConfig,
    get_today: Callable[[], date],
) -> StreamingQuery:
    """Write one weather record per key, from the first delivery that yields one. ``get_today`` is called per batch.

    The store serves as the deduplication state: its keys never expire, so a replayed batch skips records it has
    already written.
    """
    enrichable_df = filter_enrichable(events_df).select("delivery_id", *LOOKUP_COLUMNS)

    def enrich_batch(batch_df: DataFrame, _: str, **metrics: Any) -> None:
        today = get_today()
        span = KeySpan.from_totals(metrics)
        pending_df = skip_enriched(
            batch_df,
            make_stored_key_reader(batch_df.sparkSession, store)(span),
            span.rows,
        )
        matches = match_weather(pending_df, service_factory(today), today, span.rows)
        write_weather(materialize(weather_records(matches, keep="first")), store)

    return start_foreach_batch(
        enrichable_df, enrich_batch, schedule, totals=KeySpan.totals()
    )
