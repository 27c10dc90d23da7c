"""Parquet index of the weather store's keys, organized by day and hash bucket so that lookups read only what they need.

The index lives in a hidden subdirectory of the store, and new keys are committed together with their records. It also
records the store directory's modification time, and is rebuilt if an external tool has added or removed files since.
Object stores don't track directory modification times, so there the index must be rebuilt explicitly.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, struct, when

from tremorlake.functions.buckets import hash_bucket, in_buckets
from tremorlake.functions.events import extract_key_date
from tremorlake.schemas import DATE, INT, TEXT, record
from tremorlake.scratch import materialize, temporary_results
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.folder import Dates, FileTable, parse_partition_dates

INDEX_FOLDER = "_keys"

_SMALL_FILE_BYTES = 1 << 20


@dataclass(frozen=True)
class KeySpan:
    """The days and hash buckets covered by a DataFrame's keys, and the count of rows with a non-null key."""

    days: Dates
    buckets: list[int]
    rows: int

    @staticmethod
    def totals() -> dict[str, Column]:
        """Return the aggregates required by ``from_totals``, for use as observed metrics during a write."""
        has_key = col("enrichment_key").isNotNull()
        return {
            "days": collect_set(when(has_key, struct(_parse_key_date()))),
            "buckets": collect_set(when(has_key, hash_bucket("enrichment_key"))),
            "keyed_rows": count_if(has_key),
        }

    @classmethod
    def from_totals(cls, totals: Mapping[str, Any]) -> Self:
        return cls(
            {day for (day,) in totals["days"]}, totals["buckets"], totals["keyed_rows"]
        )

    @classmethod
    def of(cls, keyed_df: DataFrame) -> Self:
        return cls.from_totals(
            keyed_df.agg(
                *[agg_expr.alias(name) for name, agg_expr in cls.totals().items()]
            ).first()
        )


class KeyIndex:
    """Key index for the weather store at ``store_path``."""

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        self._spark = spark
        self._store_path = store_path
        self._files = FileSystemClient(spark, store_path)
        schema = record(enrichment_key=TEXT, bucket=INT, key_day=DATE)
        self._folder = FileTable(
            f"{store_path}/{INDEX_FOLDER}", schema, "key_day", order=("bucket",)
        )
        self._note = f"{self._folder.path}/_store_changed_at"

    def is_current(self) -> bool:
        return (
            self._files.exists(self._note)
            and self._files.read_text(self._note) == self._store_state()
        )

    def read(self, span: KeySpan | None = None) -> DataFrame:
        """Read all keys, or only those in the days and buckets of ``span``, without listing other partitions."""
        keys_df = self._folder.read(
            self._spark, span.days if span else self._folder.dates(self._spark)
        )
        return (keys_df.filter(in_buckets(span.buckets)) if span else keys_df).select(
            "enrichment_key"
        )

    def rebuild(self, records_df: DataFrame) -> None:
        self._folder.overwrite(_entries(records_df))
        self._mark_current()

    def compact(self) -> None:
        """Compact each partition that has multiple small files. An interrupted compaction forces an index rebuild."""
        file_sizes = self._files.sizes(self._folder.path)
        small_file_counts = Counter(
            name.partition("/")[0]
            for name, size in file_sizes.items()
            if size < _SMALL_FILE_BYTES
        )
        if (
            days := parse_partition_dates(
                day for day, count in small_file_counts.items() if count > 1
            )
        ) and self.is_current():
            with temporary_results(self._spark):
                entries_df = materialize(self._folder.read(self._spark, days))
                self._files.write_text(self._note, "")
                self._folder.overwrite_dates(entries_df)
            self._mark_current()

    def write_files(self, records_df: DataFrame, path: str) -> None:
        """Stage the index entries for new records at ``path``, to be committed together with the records."""
        self._folder.write_files(_entries(records_df), path)

    @contextmanager
    def following_changes(self) -> Iterator[bool]:
        """Wrap a store update. Yields whether the index is current, in which case the block must keep it in sync."""
        was_current = not self._files.exists(self._store_path) or self.is_current()
        yield was_current
        if was_current and self._files.exists(self._store_path):
            self._mark_current()

    def _mark_current(self) -> None:
        self._files.write_text(self._note, self._store_state())

    def _store_state(self) -> str:
        return json.dumps([self._files.changed_at(self._store_path)])


def _entries(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        "enrichment_key",
        hash_bucket("enrichment_key").alias("bucket"),
        _parse_key_date().alias("key_day"),
    )


def _parse_key_date() -> Column:
    return extract_key_date().try_cast("date")
