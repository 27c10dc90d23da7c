"""Per-key deduplication, ranking and joins that stay parallel under data skew."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
)

from tremorlake.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_ROWS = 200_000
HOT_KEY_ROWS = 500_000


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str, *totals: Column
) -> DataFrame:
    """Return the row with the greatest non-null ``order`` per key, plus any aggregates in ``totals``.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, max_by, order, totals)


def least_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str, *totals: Column
) -> DataFrame:
    return _deduplicate_by_key(rows, keys, min_by, order, totals)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order: Column | str,
    totals: Sequence[Column],
) -> DataFrame:
    non_key_struct = struct(*[name for name in rows.columns if name not in keys])
    aggregated = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, order).alias("chosen"), *totals
    )
    return aggregated.select(*keys, "chosen.*", *aggregated.columns[len(keys) + 1 :])


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``.

    Spark applies rank limits of up to 1,000 in each task before the shuffle, so hot keys are not shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= n)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this to join rows to an aggregate over the same keys. A plain join would reuse the aggregate's
    partitioning, and adaptive query execution only splits skewed partitions when both sides come directly from a shuffle.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_salted(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    spread_by: str,
) -> DataFrame:
    """Perform a salted inner join, splitting each key in ``hot_keys`` into the number of buckets given by ``parts``.

    Adaptive query execution splits partitions by input size, so it can't detect skew caused by join fan-out. For a hot
    key, ``skewed`` rows are salted by the hash of ``spread_by`` and ``replicated`` rows are copied to every bucket.
    """
    # Materialize the hot keys so that Spark has accurate size statistics when deciding whether to broadcast them.
    salt_counts = materialize(hot_keys.select(*keys, "parts"))
    num_salts = coalesce("parts", lit(1)).cast("int")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_counts, list(keys), "left")
            .withColumn("salt", salt)
            .drop("parts")
        )

    left = add_salt(skewed, pmod(F.hash(spread_by), num_salts))
    return left.join(
        add_salt(replicated, explode(sequence(lit(0), num_salts - 1))), [*keys, "salt"]
    ).drop("salt")


def join_skewed_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using a salt to spread hot keys across tasks.

    ``rows`` is salted by ``spread_by``, and each lookup row is replicated to the salt values that occur for its key.
    ``rows`` is read twice, so it should be materialized or cheap to compute. If ``row_count`` is small, neither side
    is shuffled.
    """
    salted = with_salt(rows, spread_by)
    salts_per_key = salted.groupBy(key).agg(collect_set("share").alias("share"))
    replicated_lookup = lookup.join(
        broadcast_if_small(salts_per_key, row_count), key
    ).withColumn("share", explode("share"))
    return salted.join(
        broadcast_if_small(replicated_lookup, row_count), [key, "share"], how
    ).drop("share")


def broadcast_if_small(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` is known and at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return (
        broadcast(df) if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS else df
    )


def with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add a salt column, ``share``: the hash of a high-cardinality column modulo the number of shuffle partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("share", pmod(F.hash(spread_by), lit(num_partitions)))


def semi_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return join_null_safe(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key doesn't exist in ``other``, using null-safe equality."""
    return join_null_safe(rows, other.select(*keys).distinct(), keys, "left_anti")


def anti_join_skewed(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    crowded_from: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run ``anti_join_null_safe`` on materialized rows with arbitrary key skew, even from exact duplicates.

    The hottest keys, up to the broadcast limit, are looked up separately, and their rows are filtered map-side with a
    broadcast join. Only the remaining rows are shuffled.
    """
    hot_key_counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("key_rows"))
        .filter(col("key_rows") >= crowded_from)
    )
    top_keys = (
        hot_key_counts.orderBy(desc("key_rows")).limit(MAX_BROADCAST_ROWS).select(*keys)
    )
    hot_keys, metrics = materialize_with_metrics(top_keys, {"keys": count("*")})
    if not metrics["keys"]:
        return anti_join_null_safe(rows, other, keys)
    unmatched_hot_rows = join_null_safe(
        rows,
        broadcast(materialize(anti_join_null_safe(hot_keys, other, keys))),
        keys,
        "left_semi",
    )
    return unmatched_hot_rows.unionByName(
        anti_join_null_safe(
            join_null_safe(rows, broadcast(hot_keys), keys, "left_anti"), other, keys
        )
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
