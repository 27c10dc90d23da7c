"""Write to the gold table: append, validate, merge and compact."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from tremorlake.functions.events import has_event_key
from tremorlake.functions.times import utc_date
from tremorlake.operators import publish
from tremorlake.operators.keyed import (
    MAX_BROADCAST_ROWS,
    join_null_safe,
    anti_join_skewed,
)
from tremorlake.operators.quality import QualityError, find_mistyped_columns
from tremorlake.schemas import EVENT_KEY_COLUMNS
from tremorlake.scratch import materialize, materialize_with_metrics, temporary_results
from tremorlake.sources.folder import (
    AuditFn,
    Dates,
    FileTable,
    collect_distinct_dates,
    is_in_dates,
)
from tremorlake.sources.tables import CatalogTable, GoldTable, Table, append_gold

log = logging.getLogger(__name__)


def publish_all(
    processed: DataFrame,
    gold: GoldTable,
    run_id: str | None = None,
    audit: AuditFn | None = None,
) -> bool:
    """Atomically append all rows, including those already in gold. Returns False if ``run_id`` was already published.

    ``audit`` is called with the staged rows before the commit and can raise to abort it.
    """
    return append_gold(publish.project_gold(processed), gold, run_id, audit)


def publish_new(
    processed: DataFrame, gold: GoldTable, run_id: str | None = None
) -> None:
    """Append only the rows of events that are not in gold yet, so reruns are idempotent."""
    append_gold(
        publish.filter_new_events(processed, gold.current_rows(processed.sparkSession)),
        gold,
        run_id,
    )


def migrate_to_catalog(
    spark: SparkSession, source: FileTable, gold: CatalogTable
) -> None:
    """Create the managed table from a gold directory, leaving the source unchanged. Loads nothing if it exists."""
    source.require_settled(spark)
    gold.register(spark, first_rows=source.read(spark))


def cluster_gold(
    spark: SparkSession, gold: GoldTable, all_dates: bool = False
) -> Dates:
    """Sort date partitions by event time and store their exact time bounds.

    Only partitions written since the last run are clustered, unless ``all_dates`` is set.
    """
    table = gold.as_files(spark) if isinstance(gold, CatalogTable) else gold
    if table is None:
        raise ValueError(
            f"{gold.name} isn't a table of plain files; cluster it with its format's own command"
        )
    dates = table.folder.cluster(
        spark, table.folder.dates(spark) if all_dates else None
    )
    table.register(spark)
    log.info("clustered %d dates of %s", len(dates), gold.name)
    return dates


def warn_on_partition_mismatch(df: DataFrame) -> int:
    """Count and warn about rows whose ``quake_date`` is not the UTC date of ``quake_time``.

    Such rows widen their partition's time bounds, which makes pruning less effective.
    """
    if mismatch_count := df.filter(col("quake_date") != utc_date("quake_time")).count():
        log.warning(
            "%d rows are filed under another day than their own, which makes dashboards read more",
            mismatch_count,
        )
    return mismatch_count


@dataclass(frozen=True)
class QualityGateResult:
    """All processed rows with their publish status (``verdict``), and the row count per status."""

    rows: DataFrame
    counts: dict[str, int]


def publish_with_quality_gate(
    processed: DataFrame, gold: GoldTable, quarantine_path: str, strict: bool = False
) -> QualityGateResult:
    """Append new, valid rows to gold and overwrite the quarantine with rows that have a null or duplicate key.

    A column type mismatch fails the job before anything is written. With ``strict``, so does any row that would be
    quarantined.
    """
    if mistyped_columns := find_mistyped_columns(processed.schema):
        raise QualityError(f"not stored as double: {', '.join(mistyped_columns)}")
    status = col("verdict")
    classified = materialize(
        publish.with_publish_status(
            processed, gold.current_rows(processed.sparkSession)
        )
    )
    counts = dict(classified.groupBy(status).count().collect())
    log.info("rows per verdict: %s", counts)
    if strict and (
        violations := {
            name: counts[name] for name in publish.QUARANTINE_STATUSES if name in counts
        }
    ):
        raise QualityError(f"nothing was published because of these rows: {violations}")
    FileTable(quarantine_path, classified.schema).overwrite(
        classified.filter(status.isin(*publish.QUARANTINE_STATUSES))
    )
    append_gold(classified.filter(status == publish.PUBLISHED), gold)
    return QualityGateResult(classified, counts)


@dataclass(frozen=True)
class MergeResult:
    inserted_keys: int
    replaced_keys: int
    ignored_rows: int


def merge_into_gold(
    processed: DataFrame, gold: Table, max_broadcast_keys: int = MAX_BROADCAST_ROWS
) -> MergeResult:
    """Upsert each event's best processed row, replacing all its gold rows. Only changed partitions are rewritten.

    The event keys are broadcast if there are at most ``max_broadcast_keys``. Otherwise, duplicates in gold are
    pre-aggregated before the shuffle and skewed keys are handled separately. In both cases, the duplicates of one
    event are never shuffled to a single task.
    """
    spark = processed.sparkSession
    with temporary_results(spark):
        updates, metrics = materialize_with_metrics(
            publish.select_best_row_per_event(processed), {"keys": count("*")}
        )
        use_broadcast = metrics["keys"] <= max_broadcast_keys
        keys = updates.select(*EVENT_KEY_COLUMNS)
        affected = gold.current_rows(spark)
        if use_broadcast:
            affected = join_null_safe(
                affected, broadcast(keys), EVENT_KEY_COLUMNS, "left_semi"
            )
        inserted, replaced, dates = publish.summarize_merge(updates, affected).first()
        if dates:
            existing = gold.folder.read(spark, dates)
            if use_broadcast:
                unchanged = join_null_safe(
                    existing, broadcast(keys), EVENT_KEY_COLUMNS, "left_anti"
                )
            else:
                unchanged = anti_join_skewed(existing, keys, EVENT_KEY_COLUMNS)
            gold.folder.rewrite(
                unchanged.unionByName(updates.filter(is_in_dates("quake_date", dates))),
                dates,
            )
    gold.register(spark)
    result = MergeResult(
        inserted, replaced, ignored_rows=processed.filter(~has_event_key()).count()
    )
    log.info("%s", result)
    return result


def deduplicate_gold(spark: SparkSession, gold: Table) -> DataFrame:
    """Remove exact duplicates from gold, rewriting only the partitions that contain any.

    Returns the distinct rows with their original counts in ``copies``.
    """
    deduplicated = materialize(
        publish.deduplicate_with_counts(gold.current_rows(spark))
    )
    if dates := collect_distinct_dates(
        deduplicated.filter(col("copies") > 1), "quake_date"
    ):
        gold.folder.rewrite(
            deduplicated.filter(is_in_dates("quake_date", dates)), dates
        )
    gold.register(spark)
    return deduplicated
