"""Split rows into contiguous shards of roughly equal byte size using a distributed prefix sum.

Rows are range-partitioned by key. Each partition computes a local running sum of sizes, and the partition totals give
each partition its global offset. A row is assigned to the shard whose byte range contains the row's midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from tremorlake.llm.documents import all_columns
from tremorlake.scratch import materialize


def text_size(text: Column | str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one for the trailing separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous ``slot`` in it, replacing any columns with those names.

    Shards follow ``order``, nulls first, and each is within one row's size of the mean shard size. Ties are broken by
    size, and duplicate rows get adjacent positions. A null or non-positive size counts as 1. A shard can be empty only
    if a single row exceeds the target shard size. All columns are shuffled, so select only the ones you need. Empty
    input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    payload = df.drop("shard", "slot")
    keys = [col(name).alias(f"key_{i}") for i, name in enumerate(order)]
    sized = df.select(
        struct(*all_columns(payload)).alias("row"),
        *keys,
        greatest(size, lit(1)).alias("size"),
    )
    sort_cols = [*sized.columns[1:]]

    # Range boundaries come from a random sample, so materialize the per-partition sums before anything depends on them.
    partitioned = sized.repartitionByRange(*sort_cols).withColumn(
        "part", spark_partition_id()
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = F.sum("size").over(window).alias("bytes"), count("*").over(
        window
    ).alias("rank")
    local_sums = materialize(partitioned.select("row", "part", "size", *running_sums))

    # Only one row per partition and one per shard is moved to a single task or broadcast.
    totals = local_sums.groupBy("part").agg(
        F.max("bytes").alias("bytes"), F.max("rank").alias("rank")
    )
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        *(
            coalesce(F.sum(name).over(preceding), lit(0)).alias(f"{name}_before")
            for name in ("bytes", "rank")
        ),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    twice_midpoint = (2 * (col("bytes_before") + col("bytes")) - col("size")).cast(
        "decimal(28, 0)"
    )
    shard = call_function("div", twice_midpoint * n_shards, 2 * col("total")).cast(
        "int"
    )
    sharded = local_sums.join(broadcast(offsets), "part").select(
        "row", shard.alias("shard"), (col("rank_before") + col("rank")).alias("rank")
    )
    min_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first"))
    return sharded.join(broadcast(min_ranks), "shard").select(
        "row.*", "shard", (col("rank") - col("first")).alias("slot")
    )


def write_shards(documents: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents as Parquet to a new ``path``, partitioned by ``shard`` and sorted by ``slot``.

    A shard may be written by multiple tasks; sorting its files by name preserves slot order.
    """
    sharded = assign_shards(documents, n_shards, text_size())
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
