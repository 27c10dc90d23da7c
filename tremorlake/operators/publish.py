"""Select the processed rows to publish to the gold layer."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    some,
    struct,
    unix_micros,
    when,
)

from tremorlake.functions.events import has_event_key
from tremorlake.operators.keyed import (
    join_null_safe,
    top_n_per_key,
    union_all,
    anti_join_null_safe,
)
from tremorlake.operators.quality import REQUIRED_COLUMNS
from tremorlake.schemas import EVENT_KEY_COLUMNS, GOLD_SCHEMA

PUBLISHED = "published"
QUARANTINE_STATUSES = ("null_key", "duplicate_key")


def project_gold(processed: DataFrame) -> DataFrame:
    """Select the twelve gold columns. The weather cell is omitted because it equals the event's cell."""
    return processed.select(*GOLD_SCHEMA.names)


def filter_new_events(processed: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the processed rows, including duplicates, whose event key (id and time) is not in gold."""
    return anti_join_null_safe(project_gold(processed), gold, EVENT_KEY_COLUMNS)


def get_new_distinct_rows(processed: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the distinct processed rows that have no exact match in gold."""
    return anti_join_null_safe(
        project_gold(processed).distinct(), gold, GOLD_SCHEMA.names
    )


def with_publish_status(processed: DataFrame, gold: DataFrame) -> DataFrame:
    """Label each processed row with the first matching status: null_key, duplicate_key, already_published or published."""
    keys = union_all(
        [
            processed.select(*EVENT_KEY_COLUMNS, lit(False).alias("is_gold")),
            gold.select(*EVENT_KEY_COLUMNS, lit(True).alias("is_gold")),
        ]
    )
    occurrences = col("occurrences")
    key_stats = keys.groupBy(*EVENT_KEY_COLUMNS).agg(
        count_if(~col("is_gold")).alias("occurrences"), some("is_gold").alias("in_gold")
    )
    status = (
        when(reduce(or_, (col(name).isNull() for name in REQUIRED_COLUMNS)), "null_key")
        .when(occurrences > 1, "duplicate_key")
        .when(col("in_gold"), "already_published")
        .otherwise(PUBLISHED)
    )
    joined = join_null_safe(
        project_gold(processed),
        key_stats.filter(occurrences > 0),
        EVENT_KEY_COLUMNS,
        "left",
    )
    return joined.select(*GOLD_SCHEMA.names, status.alias("verdict"))


def select_best_row_per_event(processed: DataFrame) -> DataFrame:
    """Keep the row whose weather is closest in time for each non-null event key. The remaining columns break ties."""
    time_diff = F.abs(unix_micros("weather_time") - unix_micros("quake_time"))
    order_by = [
        time_diff.asc_nulls_last(),
        *[
            asc_nulls_last(name)
            for name in GOLD_SCHEMA.names
            if name not in EVENT_KEY_COLUMNS
        ],
    ]
    return top_n_per_key(
        project_gold(processed).filter(has_event_key()), EVENT_KEY_COLUMNS, order_by, 1
    ).drop("rank")


def summarize_merge(corrections: DataFrame, gold: DataFrame) -> DataFrame:
    """Summarize an upsert of ``corrections`` in one row: keys inserted, keys replaced and ``dates`` whose rows change."""
    combined = union_all(
        [
            corrections.withColumn("is_gold", lit(False)),
            gold.withColumn("is_gold", lit(True)),
        ]
    )
    row_versions = (
        combined.filter(has_event_key())
        .groupBy(*GOLD_SCHEMA.names)
        .agg(
            count_if("is_gold").alias("copies"),
            some(~col("is_gold")).alias("corrected"),
        )
    )
    gold_count = col("copies")
    key_stats = row_versions.groupBy(*EVENT_KEY_COLUMNS).agg(
        F.sum(gold_count).alias("copies"),
        some("corrected").alias("corrected"),
        count("*").alias("variants"),
        collect_set(struct("quake_date")).alias("dates"),
    )
    changed_dates = when(
        (gold_count != 1) | (col("variants") > 1), col("dates.quake_date")
    )
    return key_stats.filter("corrected").agg(
        count_if(gold_count == 0).alias("inserted"),
        count_if(gold_count > 0).alias("replaced"),
        array_distinct(flatten(collect_set(changed_dates))).alias("dates"),
    )


def deduplicate_with_counts(gold: DataFrame) -> DataFrame:
    """Return each distinct gold row with its occurrence count in ``copies``."""
    return gold.groupBy(*GOLD_SCHEMA.names).agg(count("*").alias("copies"))


def compute_changeset(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``current`` into ``desired``. Both must have one row per id.

    Inserts and updates carry the new row. ``previous_date`` is the former ``quake_date`` of an updated or deleted row.
    """
    new, old = col("new"), col("old")
    snapshots = [
        df.select("id", struct(*GOLD_SCHEMA.names).alias(name))
        for name, df in (("new", desired), ("old", current))
    ]
    changed = snapshots[0].join(snapshots[1], "id", "full").filter(~new.eqNullSafe(old))
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changeset = changed.select(
        change_type.alias("change"),
        coalesce(new, old).alias("row"),
        old["quake_date"].alias("was"),
    )
    return changeset.select("change", "row.*", col("was").alias("previous_date"))
