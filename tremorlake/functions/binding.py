"""Helpers for reusing an expensive expression without re-evaluating it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return get(transform(array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, which must be selected as a top-level column.

    Predicate pushdown inlines a regular column's expression into the filter, duplicating it. Spark never pushes a
    filter on a generator's output below the generator.
    """
    return explode(array(value))
