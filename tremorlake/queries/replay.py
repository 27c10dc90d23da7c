"""Helpers for replaying jobs on a snapshot, with a fixed reference time and an isolated lake per job."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tremorlake.lake import Lake
from tremorlake.operators.ingest import format_event_lines
from tremorlake.scratch import new_scratch_path
from tremorlake.sources.landing import write_landing
from tremorlake.sources.snapshot import Snapshot
from tremorlake.sources.tables import CatalogTable, append_gold, write_processed
from tremorlake.sources.weather_service import RecordedWeatherService
from tremorlake.sources.weather_store import write_weather
from tremorlake.streaming.batches import StreamConfig
from tremorlake.together import map_concurrently

# Default value of "now" for queries.
SNAPSHOT_TIME = datetime(2024, 1, 31, tzinfo=UTC)


def _format_history_lines(snapshot: Snapshot) -> DataFrame:
    return format_event_lines(snapshot.table("raw_quakes"))


_LAYER_RESTORERS = {
    "history": lambda snapshot, lake: write_landing(
        _format_history_lines(snapshot), lake.landing
    ),
    "landing": lambda snapshot, lake: write_landing(snapshot.lines(), lake.landing),
    "weather": lambda snapshot, lake: write_weather(
        snapshot.table("weather_records"), lake.weather
    ),
    "processed": lambda snapshot, lake: write_processed(
        snapshot.stored_table("processed_quakes"), lake.processed
    ),
    "gold": lambda snapshot, lake: append_gold(
        snapshot.table("gold_quakes"), lake.gold
    ),
}
LAYERS = tuple(_LAYER_RESTORERS)

# The typed history and the recent lines are both written to the raw layer, which does not support concurrent writers.
_RAW_LAYERS = ("history", "landing")

_lake_override: ContextVar[Lake | None] = ContextVar("named_lake", default=None)


@contextmanager
def replaying_in(lake: Lake | None) -> Iterator[None]:
    """Use ``lake``, which must be empty, for the layers and tables of a single query run inside this context."""
    token = _lake_override.set(lake)
    try:
        yield
    finally:
        _lake_override.reset(token)


def get_or_create_lake(spark: SparkSession) -> Lake:
    """Return the lake set by ``replaying_in``, or a new one in the checkpoint directory with its own database."""
    return _lake_override.get() or Lake.under(
        new_scratch_path(spark, "lake"), database=f"replay_{uuid.uuid4().hex}"
    )


def restore(
    snapshot: Snapshot, layers: Sequence[str], lake: Lake | None = None
) -> Lake:
    """Write the snapshot's rows unchanged to the selected ``LAYERS`` of a lake (a new one by default)."""
    lake = lake or get_or_create_lake(snapshot.spark)

    def restore_sequentially(layer_group: Sequence[str]) -> None:
        for layer in layer_group:
            _LAYER_RESTORERS[layer](snapshot, lake)

    layer_groups = [
        [layer for layer in _RAW_LAYERS if layer in layers],
        *[[layer] for layer in layers if layer not in _RAW_LAYERS],
    ]
    map_concurrently(snapshot.spark, restore_sequentially, layer_groups)
    return lake


def managed_gold_table(lake: Lake) -> CatalogTable:
    """Return a catalog-managed gold table in a database separate from the lake's."""
    return CatalogTable(
        f"{lake.gold.name.partition('.')[0]}_managed.gold_quakes",
        database_location=lake.derived,
    )


def recorded_weather_service(snapshot: Snapshot) -> RecordedWeatherService:
    return RecordedWeatherService(snapshot.table("weather_responses"))


def available_now_schedule(lake: Lake) -> StreamConfig:
    """Return a stream config that processes all available data and then stops."""
    return StreamConfig(f"{lake.checkpoints}/replay", every=None)
