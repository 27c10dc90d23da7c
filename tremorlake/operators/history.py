"""Track event versions, revisions and aliases across multiple deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    sequence,
    split,
    struct,
    when,
)

from tremorlake.functions.events import event_date, has_plausible_magnitude, has_time
from tremorlake.functions.geo import snap_coordinate
from tremorlake.functions.times import utc_date
from tremorlake.operators.components import aggregate_components
from tremorlake.operators.keyed import greatest_per_key
from tremorlake.operators.running import (
    assign_balanced_blocks,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tremorlake.scratch import materialize

REVISED_COLUMNS = ("magnitude", "longitude", "latitude", "time_ms")

_ARRIVAL_ORDER = ("arrived_at", "delivery_id")


def last_deliveries(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` from each event's last delivery."""
    events_with_id = events.filter(col("id").isNotNull()).select(
        "id", "delivery_id", *columns
    )
    return greatest_per_key(events_with_id, ["id"], "delivery_id").drop("delivery_id")


def current_versions(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the delivery with the latest ``updated_ms`` per id, so late-arriving stale versions are ignored."""
    sort_key = struct("updated_ms", "delivery_id")
    return greatest_per_key(
        events.filter(col("id").isNotNull()), ["id"], sort_key, *aggregates
    )


def magnitude_count_deltas(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Return the net change in ``events`` per day and magnitude when ``removed`` versions are replaced by ``added``."""
    deltas = [
        versions.filter(has_time()).select(
            event_date().alias("quake_day"), "magnitude", lit(sign).alias("events")
        )
        for versions, sign in ((removed, -1), (added, 1))
    ]
    return net_changes(deltas[0].union(deltas[1]))


def daily_magnitude(changes: DataFrame) -> DataFrame:
    """Compute the event count and mean and maximum magnitude per day from all of its ``magnitude_count_deltas``."""
    event_count = col("events")
    magnitude = col("magnitude")
    return (
        net_changes(changes)
        .groupBy("quake_day")
        .agg(
            F.sum(event_count).alias("events"),
            (
                F.sum(event_count * magnitude)
                / F.sum(when(magnitude.isNotNull(), event_count))
            ).alias("avg_magnitude"),
            F.max(magnitude).alias("max_magnitude"),
        )
    )


def net_changes(changes: DataFrame) -> DataFrame:
    """Sum the count deltas per day and magnitude, dropping groups that net to zero."""
    return (
        changes.groupBy("quake_day", "magnitude")
        .agg(F.sum("events").alias("events"))
        .filter(col("events") != 0)
    )


def _block_by_arrival_order(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Split each id's deliveries into blocks by arrival order for ``with_running_aggregates``."""
    events_with_id = events.filter(col("id").isNotNull()).select(
        "id", *_ARRIVAL_ORDER, *columns
    )
    return assign_balanced_blocks(events_with_id, ["id"], _ARRIVAL_ORDER)


def revision_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of deliveries with the same magnitude, position and time."""
    state = col("state")
    is_new_version = col("opens")
    blocks = _block_by_arrival_order(events, struct(*REVISED_COLUMNS).alias("state"))
    with_previous = with_running_aggregates(
        blocks,
        ["id"],
        _ARRIVAL_ORDER,
        previous=running_max(struct(*_ARRIVAL_ORDER, state)),
    )
    flagged = with_previous.withColumn(
        "opens", (~state.eqNullSafe(col("previous.state"))).cast("int")
    )
    numbered = with_running_aggregates(
        flagged, ["id"], _ARRIVAL_ORDER, opened=running_sum(is_new_version)
    )

    # Each delivery counts toward its own version. One that starts a new version also sets the previous one's valid_to.
    version_number = (col("opened") + is_new_version).cast("int")
    version_offsets = sequence(
        lit(0), when(version_number > 1, is_new_version).otherwise(0)
    )
    exploded = numbered.withColumn("step", explode(version_offsets))
    is_own_version = col("step") == 0
    return exploded.groupBy("id", (version_number - col("step")).alias("version")).agg(
        *[
            F.max(when(is_own_version, state[name])).alias(name)
            for name in REVISED_COLUMNS
        ],
        F.min(when(is_own_version, col("arrived_at"))).alias("valid_from"),
        F.min(when(~is_own_version, col("arrived_at"))).alias("valid_to"),
        count_if(is_own_version).alias("deliveries"),
    )


def redelivery_profile(events: DataFrame) -> DataFrame:
    """Count deliveries per arrival date, split into new events, revisions, duplicates and outdated versions."""
    # Wrap updated_ms in a struct so that null compares as the oldest version.
    version = col("version")
    max_seen_version = col("known")
    blocks = _block_by_arrival_order(events, struct("updated_ms").alias("version"))
    with_max_seen = with_running_aggregates(
        blocks, ["id"], _ARRIVAL_ORDER, known=running_max(version)
    )
    return with_max_seen.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("deliveries"),
        count_if(max_seen_version.isNull()).alias("new_events"),
        count_if(version > max_seen_version).alias("revisions"),
        count_if(version == max_seen_version).alias("repeats"),
        count_if(version < max_seen_version).alias("outdated"),
    )


def revision_drift(events: DataFrame) -> DataFrame:
    """Summarize, per network, how much events changed between their first delivery and their current version."""
    magnitude = when(has_plausible_magnitude(), col("magnitude")).alias("magnitude")
    cell_day = struct(
        snap_coordinate("latitude"), snap_coordinate("longitude"), event_date()
    ).alias("cell_day")
    versions = events.select(
        "id", *_ARRIVAL_ORDER, "updated_ms", "net", magnitude, cell_day
    )
    first_version = min_by(
        struct("magnitude", "cell_day"), struct(*_ARRIVAL_ORDER)
    ).alias("first")
    magnitude_delta = col("magnitude") - col("first.magnitude")
    by_network = current_versions(versions, first_version).groupBy("net")
    return by_network.agg(
        count("*").alias("events"),
        count_if(col("cell_day") != col("first.cell_day")).alias("moved_cell_or_day"),
        count_if(magnitude_delta != 0).alias("changed_magnitude"),
        avg(magnitude_delta).alias("mean_change"),
        avg(F.abs(magnitude_delta)).alias("mean_abs_change"),
        F.max(F.abs(magnitude_delta)).alias("max_abs_change"),
    )


def alias_groups(events: DataFrame) -> DataFrame:
    """Map each event alias to a canonical ``event_id``, the smallest alias in its connected component.

    A delivery links its ``id`` and ``ids``. Each alias is linked only to the first, so the edge count stays linear.
    """
    raw_aliases = concat(array("id"), split(coalesce("ids", lit("")), ","))
    alias_lists = events.select(
        "delivery_id", F.filter(raw_aliases, lambda name: name != "").alias("names")
    )
    alias_pairs = alias_lists.select(
        "delivery_id",
        get("names", 0).alias("source"),
        posexplode("names").alias("position", "target"),
    )
    # Attribute each delivery to its first alias only, to avoid double counting.
    counted_delivery_id = when(col("position") == 0, col("delivery_id"))
    pair_stats = materialize(
        alias_pairs.groupBy("source", "target").agg(
            count(counted_delivery_id).alias("deliveries"),
            F.max(counted_delivery_id).alias("last"),
        )
    )
    nodes = pair_stats.groupBy(col("target").alias("node")).agg(
        F.sum("deliveries").alias("deliveries"), F.max("last").alias("last")
    )
    edges = pair_stats.filter(col("source") != col("target")).select("source", "target")
    return aggregate_components(
        nodes,
        edges,
        F.min("node").alias("event_id"),
        count("*").alias("aliases"),
        F.sum("deliveries").alias("deliveries"),
        F.max("last").alias("last_delivery_id"),
    ).withColumnRenamed("node", "alias")
