"""Enrich landed lines, join them with weather and publish them to gold in a single streaming job."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tremorlake.lake import Lake
from tremorlake.operators.enrich import WeatherService
from tremorlake.operators.ingest import parse_event_lines
from tremorlake.operators.keyed import semi_join_null_safe
from tremorlake.operators.transform import (
    CELL_DAY_KEYS,
    join_cell_day,
    prepare_quakes_for_join,
    prepare_weather_for_join,
)
from tremorlake.plans.enrich import (
    fetch_missing_weather,
    report,
    make_stored_key_reader,
)
from tremorlake.schemas import GOLD_SCHEMA, WEATHER_RECORD_SCHEMA
from tremorlake.scratch import materialize
from tremorlake.sources.folder import FileTable, collect_distinct_dates
from tremorlake.sources.tables import append_gold
from tremorlake.sources.weather_store import read_weather_for_dates, write_weather
from tremorlake.streaming.batches import StreamConfig, start_foreach_batch


def stream_to_gold(
    lines: DataFrame,
    service_factory: Callable[[date], WeatherService],
    lake: Lake,
    schedule: StreamConfig,
    get_today: Callable[[], date],
) -> StreamingQuery:
    """Store weather for each new key, and append each matching line and weather record pair to gold exactly once.

    New lines are joined with the stored records for their dates. New records are joined with lines from earlier
    batches, which are kept in a date-partitioned state table. Lines without a record are reported in the quarantine.
    This job must be the only writer appending to the weather store and gold.
    """
    state_path = f"{lake.derived}/stream_to_gold"

    def publish_batch(events_df: DataFrame, batch_id: str) -> None:
        spark, today = events_df.sparkSession, get_today()
        enrichment = fetch_missing_weather(
            events_df,
            make_stored_key_reader(spark, lake.weather),
            service_factory(today),
            today,
            keep="first",
        )
        report(enrichment, lake, today, batch_id)
        # Stage the new records first, or a replay would find them in the store and treat them as pre-existing.
        staging_table = FileTable(
            f"{state_path}/records/{batch_id}", WEATHER_RECORD_SCHEMA
        )
        staging_table.append(enrichment.records, batch_id)
        new_records_df = staging_table.read(spark)
        write_weather(new_records_df, lake.weather, batch_id)

        new_quakes_df = prepare_quakes_for_join(events_df)
        new_weather_df = prepare_weather_for_join(new_records_df)
        state_table = FileTable(
            f"{state_path}/quakes", new_quakes_df.schema, "quake_date"
        )
        dates = collect_distinct_dates(new_quakes_df, "quake_date")
        stored_records_df = read_weather_for_dates(spark, lake.weather, dates)
        weather_df = materialize(
            semi_join_null_safe(
                prepare_weather_for_join(stored_records_df),
                new_quakes_df,
                CELL_DAY_KEYS,
            )
        )
        prior_quakes_df = semi_join_null_safe(
            state_table.read(
                spark, collect_distinct_dates(new_weather_df, "quake_date")
            ),
            new_weather_df,
            CELL_DAY_KEYS,
        )
        joined_dfs = [
            join_cell_day(*sides).select(*GOLD_SCHEMA.names)
            for sides in (
                (new_quakes_df, weather_df),
                (prior_quakes_df, new_weather_df),
            )
        ]
        # Commit gold before the state, so a replay that recomputes the joins never finds this batch in the state.
        append_gold(joined_dfs[0].union(joined_dfs[1]), lake.gold, batch_id)
        state_table.append(new_quakes_df, batch_id)
        state_table.merge_small_files(spark, dates)

    return start_foreach_batch(
        parse_event_lines(lines.select("delivery_id", "line")), publish_batch, schedule
    )
