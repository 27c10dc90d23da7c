"""Array column expressions that scale to very large arrays within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tremorlake.functions.binding import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling, avoiding the quadratic cost of repeated appends."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(arr: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(greatest(size(arr), lit(1))))), arr, scan_step
        )

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` into sorted, disjoint ``(start, end)`` ranges."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            sorted_spans["start"],
            lambda start, i: (i == 0) | (start > get(max_ends, i - 1)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = transform(
        spans,
        lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    return let(
        sort_array(bounds),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )
