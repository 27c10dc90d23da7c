"""Helpers for selecting document columns and filtering documents by id, without shuffling text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tremorlake.scratch import materialize

MAX_BROADCAST_VALUES = 4_000_000


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def lookup_side(
    numbers: DataFrame, max_numbers: int = MAX_BROADCAST_VALUES
) -> DataFrame:
    """Materialize a numeric lookup table for a join against wide rows.

    The table is broadcast if it has at most ``max_numbers`` values (rows times columns). Otherwise the join shuffles
    both sides.
    """
    materialized = materialize(numbers)
    return (
        broadcast(materialized)
        if materialized.count() * len(materialized.columns) <= max_numbers
        else materialized
    )


def semi_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return documents.join(
        lookup_side(ids.select("doc_id")), "doc_id", "left_semi"
    ).select(*all_columns(documents))


def anti_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or not in ``ids``."""
    return documents.join(
        lookup_side(ids.select("doc_id")), "doc_id", "left_anti"
    ).select(*all_columns(documents))


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns in order, quoting their names to handle special characters."""
    return [col("`{}`".format(name.replace("`", "``"))) for name in df.columns]
