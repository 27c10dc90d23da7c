"""A file-based table, optionally partitioned by date, with writes that can recover from an interruption."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tremorlake.sources.appends import IdempotentAppender
from tremorlake.sources.files import FileSystemClient, literal_path
from tremorlake.sources.literals import create_empty_df
from tremorlake.sources.swaps import FileReplacements

FILES_PER_MERGE = 16

# Upper bounds, in bytes, of the compaction size tiers. Larger files are never compacted.
_FILE_SIZE_TIERS = (256 << 10, 4 << 20, 64 << 20)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Dates = Collection[date | None]
# Validates a staged batch before it is visible to readers, and raises to reject it (write-audit-publish).
AuditFn = Callable[[DataFrame], object]


def collect_distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates to the driver. The result is bounded by the date range, not the row count."""
    return {row[0] for row in df.select(column).distinct().collect()}


def parse_partition_dates(partition_names: Iterable[str]) -> set[date | None]:
    """Parse the dates from partition names such as ``day=2024-01-31``."""
    values = (name.partition("=")[2] for name in partition_names)
    return {
        None if value in (_NULL_PARTITION, "null") else date.fromisoformat(value)
        for value in values
        if value
    }


def is_in_dates(column: str, dates: Dates) -> Column:
    matches_date = col(column).isin([day for day in dates if day])
    return matches_date | col(column).isNull() if None in dates else matches_date


@dataclass(frozen=True)
class FileTable:
    """A table of files with a common schema under ``path``. Supports only one writer at a time.

    Files in each date partition are sorted by the ``order`` columns to enable data skipping. Writes are staged in
    ``journal``, which defaults to a sibling of the table directory.
    """

    path: str
    schema: StructType
    date_column: str | None = None
    format: str = "parquet"
    order: tuple[str, ...] = ()
    journal: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        return FileSystemClient(spark, self.path).exists(self.path)

    def dates(self, spark: SparkSession) -> set[date | None]:
        """Return the dates that have a partition directory."""
        names = FileSystemClient(spark, self.path).names(self.path)
        return parse_partition_dates(
            name for name in names if name.startswith(f"{self.date_column}=")
        )

    def read(self, spark: SparkSession, dates: Dates | None = None) -> DataFrame:
        """Read all rows, or only the ``dates`` partitions without listing the rest. A missing table reads as empty."""
        paths = (
            [self.path]
            if dates is None
            else [f"{self.path}/{self._subfolder(day)}" for day in set(dates)]
        )
        return self._read(
            spark, list(filter(FileSystemClient(spark, self.path).exists, paths))
        )

    def read_batch(self, spark: SparkSession, batch_id: str) -> DataFrame:
        """Read the rows appended under ``batch_id`` to an unpartitioned table, without listing other files."""
        return self._read(
            spark,
            [f"{self.path}/{name}" for name in self.appends(spark).paths_of(batch_id)],
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must be recomputable, since an interrupted write is repaired by a rerun."""
        self._require_only_own_files(df.sparkSession)
        self.recover(df.sparkSession)
        self.write_files(df, self.path)

    def overwrite_dates(self, df: DataFrame, dates_to_clear: Dates = ()) -> None:
        """Overwrite the date partitions in ``df`` and empty ``dates_to_clear``. Each is written once, without staging.

        As with ``overwrite``, ``df`` must not be derived from this table, and an interrupted write requires a rerun.
        """
        spark = df.sparkSession
        self._require_only_own_files(spark)
        self.recover(spark)
        partitioned_writer = self._writer(self._arranged(df)).partitionBy(
            self.date_column
        )
        partitioned_writer.option("partitionOverwriteMode", "dynamic").save(self.path)
        for day in dates_to_clear:
            self._writer(
                create_empty_df(spark, self.schema).drop(self.date_column)
            ).save(f"{self.path}/{self._subfolder(day)}")

    def append(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        on_publish: Callable[[], None] = lambda: None,
        audit_fn: AuditFn | None = None,
    ) -> bool:
        """Append ``df`` atomically. A failure in ``audit_fn`` or ``on_publish`` also leaves the table unchanged.

        Return False if ``batch_id`` was already committed.
        """
        spark = df.sparkSession

        def write_and_audit(staging_path: str) -> None:
            self.write_files(df, staging_path)
            if audit_fn:
                audit_fn(replace(self, path=staging_path).read(spark))

        self.swaps(spark).settle()
        return self.appends(spark, on_publish).add(batch_id, write_and_audit)

    def rewrite(self, df: DataFrame, dates: Dates | None = None) -> None:
        """Replace the ``dates`` partitions (default: all) with rows for those dates, which may be derived from them.

        Call ``recover`` before reading the data to be rewritten. It also completes an interrupted rewrite.
        """
        self._replace_dates(df.sparkSession, dates, partial(self.write_files, df))

    def merge_small_files(
        self,
        spark: SparkSession,
        dates: Dates,
        reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> int:
        """Compact each size tier of a partition that has ``FILES_PER_MERGE`` files. Return how many were replaced.

        Size-tiered compaction bounds how often a row is rewritten, however long appends continue. ``reduce_fn`` may
        drop or combine rows, but sees only a subset of each partition. Only the table's single writer may call this.
        """
        self.recover(spark)
        fs, old_files = FileSystemClient(spark, self.path), []
        for partition_dir in map(self._subfolder, set(dates)):
            old_files += [
                f"{partition_dir}/{name}"
                for name in _select_files_to_compact(
                    fs.sizes(f"{self.path}/{partition_dir}")
                )
            ]
        if old_files:
            df = self._read(
                spark, [literal_path(f"{self.path}/{name}") for name in old_files]
            )
            self.swaps(spark).replace(
                old_files, partial(self.write_files, reduce_fn(df))
            )
        return len(old_files)

    def recover(self, spark: SparkSession) -> None:
        """Recover any append or rewrite left incomplete by an interrupted run."""
        self.appends(spark).settle()
        self.swaps(spark).settle()

    def require_settled(self, spark: SparkSession) -> None:
        self.swaps(spark).require_settled()

    def appends(
        self, spark: SparkSession, on_publish: Callable[[], None] = lambda: None
    ) -> IdempotentAppender:
        return IdempotentAppender(spark, self.path, self.journal, on_publish)

    def swaps(self, spark: SparkSession) -> FileReplacements:
        return FileReplacements(spark, self.path, self.journal)

    def write_files(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to ``path`` using this table's format, partitioning and sort order."""
        self._writer(self._arranged(df)).partitionBy(
            [self.date_column] if self.date_column else []
        ).save(path)

    def _replace_dates(
        self, spark: SparkSession, dates: Dates | None, write_fn: Callable[[str], None]
    ) -> None:
        self._require_only_own_files(spark)
        self.require_settled(spark)
        fs = FileSystemClient(spark, self.path)
        prefixes = [""] if dates is None else {f"{self._subfolder(d)}/" for d in dates}
        old_files = [
            prefix + name
            for prefix in prefixes
            for name in fs.sizes(f"{self.path}/{prefix}")
        ]
        self.swaps(spark).replace(old_files, write_fn)

    def _require_only_own_files(self, spark: SparkSession) -> None:
        """Raise if the directory contains unrelated files, so that a wrong path fails before they are overwritten."""
        for name in FileSystemClient(spark, self.path).names(self.path):
            if not (
                name.startswith(f"{self.date_column}=")
                if self.date_column
                else name.endswith(f".{self.format}")
            ):
                raise FileExistsError(
                    f"{self.path} is not replaced, because {name!r} in it isn't part of this dataset"
                )

    def _arranged(
        self,
        df: DataFrame,
        observe_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Rebalance and sort by date, so that a small partition gets one file and a large one is split across tasks."""
        df = df.select(*self.schema.names)
        if not self.date_column:
            return df
        return observe_fn(df.hint("rebalance", self.date_column)).sortWithinPartitions(
            self.date_column, *self.order
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = {"partitionOverwriteMode": "static", "ignoreNullFields": "false"}
        return df.write.format(self.format).mode("overwrite").options(**options)

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(spark, self.schema)
        reader = (
            spark.read.format(self.format)
            .schema(self.schema)
            .option("basePath", self.path)
        )
        return reader.load(paths).select(*self.schema.names)

    def _subfolder(self, day: date | None) -> str:
        return f"{self.date_column}={day or _NULL_PARTITION}"


def _select_files_to_compact(file_sizes: Mapping[str, int]) -> list[str]:
    files_by_tier = defaultdict(list)
    for name, size in file_sizes.items():
        if tier := next((limit for limit in _FILE_SIZE_TIERS if size < limit), None):
            files_by_tier[tier].append(name)
    return [
        name
        for names in files_by_tier.values()
        if len(names) >= FILES_PER_MERGE
        for name in names
    ]
