"""Rankings over the gold table: most recent events, strongest events and most active locations."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from tremorlake.functions.events import has_event_key, has_position, extract_region
from tremorlake.functions.times import as_utc
from tremorlake.operators.keyed import top_n_per_key
from tremorlake.schemas import EVENT_KEY_COLUMNS

HEAVY_HITTER_SHARE = 0.0015


def most_recent_quakes(gold: DataFrame, now: datetime, limit: int = 100) -> DataFrame:
    """Return the latest events up to ``now``, deduplicated and ranked from 1.

    A first pass over the timestamps alone finds a cutoff, so only the rows at or after it are aggregated.
    """
    quake_time = col("quake_time")
    candidates = gold.filter(
        has_event_key() & has_position() & (quake_time <= as_utc(now))
    )
    cutoff = (
        candidates.select(quake_time)
        .distinct()
        .orderBy(quake_time.desc())
        .limit(limit)
        .select(F.min(quake_time))
        .scalar()
    )
    by_event = candidates.filter(quake_time >= cutoff).groupBy(
        "id", quake_time, "latitude", "longitude"
    )
    events = by_event.agg(
        F.max("magnitude").alias("magnitude"), F.min("location").alias("location")
    )
    order_by = [quake_time.desc(), "id", "latitude", "longitude"]
    latest = events.orderBy(*order_by).limit(limit)
    return latest.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def strongest_by_region(gold: DataFrame, limit: int = 3) -> DataFrame:
    """Return each region's strongest events, earliest first on ties, along with the region's event count."""
    with_magnitude = gold.filter(has_event_key() & col("magnitude").isNotNull())
    region = extract_region(col("location")).alias("region")
    events = with_magnitude.groupBy(region, *EVENT_KEY_COLUMNS).agg(
        F.max("magnitude").alias("magnitude")
    )
    strongest = top_n_per_key(
        events, ["region"], [desc("magnitude"), "quake_time", "id"], limit
    )
    # Counting the magnitude column gives both branches the same subplan, so they share one scan and shuffle.
    region_counts = events.groupBy("region").agg(
        count("magnitude").alias("region_events")
    )
    return strongest.join(region_counts, "region").select(
        "region", "rank", *EVENT_KEY_COLUMNS, "magnitude", "region_events"
    )


def busiest_locations(
    gold: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the locations that account for at least ``min_share`` of the rows with a non-null location.

    Counts are exact. Each task emits one partial count per location, which parallelizes better than merging sketches
    in a single task.
    """
    counts = (
        gold.filter(col("location").isNotNull())
        .groupBy("location")
        .agg(count("*").alias("approx_rows"))
    )
    total_rows = counts.select(F.sum("approx_rows")).scalar()
    return counts.withColumn("total_rows", total_rows).filter(
        col("approx_rows") >= col("total_rows") * min_share
    )
