"""Running aggregates, ranks and exact quantiles that scale to large or skewed groups.

A plain window function sorts each group in a single task. These operators split each group into ordered blocks
instead: one window runs within each block, and a second, small window accumulates the totals across blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    desc,
    floor,
    greatest,
    least,
    log1p,
    signum,
    spark_partition_id,
    when,
    zeroifnull,
)

from tremorlake.scratch import materialize

_BLOCKS_PER_LOG_UNIT = 1024


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows in a group, or the following rows if ``ahead`` is true."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False


def running_sum(value: Column, ahead: bool = False) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), ahead
    )


def running_max(value: Column, ahead: bool = False) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, ahead)


def running_min(value: Column, ahead: bool = False) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, ahead)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates that exclude the current row. The keys must not be null.

    ``df`` must have a ``block`` column that is non-decreasing in ``order`` within each group. The input is scanned
    twice, so it should be materialized or come directly from an aggregation.
    """
    block_keys = [*keys, "block"]

    def aggregate_over(
        partition_by: Sequence[str],
        order_by: Sequence[str],
        spec: RunningAggregate,
        value: Column,
    ) -> Column:
        direction = desc if spec.ahead else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return spec.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_totals = df.groupBy(*block_keys).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    carry_columns = {
        f"carried_{name}": aggregate_over(keys, ["block"], spec, col(name))
        for name, spec in aggregates.items()
    }
    block_carries = (
        block_totals.withColumns(carry_columns)
        .select(*block_keys, *carry_columns)
        .dropna(how="all", subset=list(carry_columns))
    )
    within_block = df.withColumns(
        {
            name: aggregate_over(block_keys, order, spec, spec.value)
            for name, spec in aggregates.items()
        }
    )
    merged_columns = {
        name: spec.merge(col(f"carried_{name}"), col(name))
        for name, spec in aggregates.items()
    }
    return (
        within_block.join(block_carries, block_keys, "left")
        .withColumns(merged_columns)
        .drop(*carry_columns)
    )


def assign_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into similarly sized blocks regardless of skew, and materialize to keep the blocks stable."""
    # An explicit partition count stops AQE from coalescing blocks of duplicate rows just because they compress well.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        df.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "block", spark_partition_id()
        )
    )


def value_ranks(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with the counts needed to rank it.

    ``count`` is the value's frequency, ``below`` the number of rows with a smaller value, and ``total`` the number of
    non-null values in the group.
    """
    value = col(value_column)
    value_counts = df.filter(value.isNotNull()).groupBy(*keys, value_column).count()
    block = floor(signum(value) * log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
    count = col("count")
    ranked = with_running_aggregates(
        value_counts.withColumn("block", block),
        keys,
        [value_column],
        below=running_sum(count),
        above=running_sum(count, ahead=True),
    )
    return ranked.select(
        *keys,
        value_column,
        "count",
        "below",
        (col("below") + count + col("above")).alias("total"),
    )


def mean_rank() -> Column:
    """Return the 1-based average rank of the tied values in a ``value_ranks`` row."""
    return col("below") + (col("count") + 1) / 2


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute one column per named quantile for each group, interpolating linearly at rank ``q * (n - 1)``."""

    def interpolate_quantile(fraction: float) -> Column:
        def value_at(rank: Column) -> Column:
            return F.min(when(col("below") + col("count") > rank, col(value_column)))

        rank = (col("total") - 1) * fraction
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    ranks = value_ranks(df, keys, value_column)
    return ranks.groupBy(*keys).agg(
        *[
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ]
    )
