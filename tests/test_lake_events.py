"""Tests that operators accept both event orderings: file position (lake reads) and sequence number (typed events)."""

import pytest
from pyspark.sql.functions import lit

from tests.support import NOW, assert_same_rows
from tremorlake.operators import (
    fallback,
    history,
    monitoring,
    readings,
    seismicity,
    transform,
)
from tremorlake.operators.ingest import format_event_lines, parse_event_lines
from tremorlake.sources.landing import read_landing, write_landing
from tremorlake.sources.snapshot import Snapshot

OPERATORS = {
    "revisions": lambda events, _: history.revision_history(events).drop(
        "valid_from", "valid_to"
    ),
    "drift": lambda events, _: history.revision_drift(events),
    "aliases": lambda events, _: history.alias_groups(events).drop("last_delivery_id"),
    "swarms": lambda events, _: seismicity.swarm_clusters(events).drop(
        "delivery_id", "swarm_id"
    ),
    "aftershocks": lambda events, _: seismicity.aftershock_counts(events),
    "coverage": lambda events, source: monitoring.weather_coverage_by_day(
        events, source.table("weather_records")
    ),
    "best weather": lambda events, source: fallback.events_with_best_weather(
        events, source.table("weather_records")
    ),
    "lead-up": lambda events, source: readings.weather_before_quake(
        events, source.table("weather_responses")
    ).drop("delivery_id"),
    "one per event": lambda events, source: transform.cast_to_processed_schema(
        transform.join_one_per_event(
            transform.prepare_quakes_for_join(events),
            transform.prepare_weather_for_join(source.table("weather_records")),
        )
    ),
}


@pytest.fixture(scope="module")
def landed(spark, odd_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("raw") / "quakes")
    single_day_df = (
        Snapshot(spark, odd_dir).table("raw_quakes").withColumn("arrived_at", lit(NOW))
    )
    write_landing(format_event_lines(single_day_df), path)
    return path


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_results_match_for_landed_and_typed_events(
    spark, odd_dir, landed, name
):
    snapshot = Snapshot(spark, odd_dir)
    typed_df = snapshot.events().withColumn("arrived_at", lit(NOW))
    landed_df = parse_event_lines(read_landing(spark, landed))
    assert_same_rows(
        OPERATORS[name](landed_df, snapshot), OPERATORS[name](typed_df, snapshot)
    )
