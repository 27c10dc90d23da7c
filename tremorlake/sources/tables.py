"""The processed and gold layers: date-partitioned tables registered in the catalog."""

import logging
import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tremorlake.functions.times import TimeRange
from tremorlake.schemas import GOLD_SCHEMA, PROCESSED_SCHEMA
from tremorlake.scratch import materialize
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.folder import AuditFn, FileTable, parse_partition_dates
from tremorlake.sources.gold_folder import gold_file_table, filter_time_range
from tremorlake.sources.literals import create_empty_df

log = logging.getLogger(__name__)

# Non-transactional formats, whose tables are plain directories of files with no commit log.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


@dataclass(frozen=True)
class CommitLabel:
    """How a transactional format labels a commit: the write ``option``, and the SQL and column that list the labels."""

    option: str
    history: str
    column: str


COMMIT_LABELS = {
    "iceberg": CommitLabel(
        "snapshot-property.batch-id",
        "SELECT * FROM {table}.snapshots",
        "summary['batch-id']",
    ),
    "delta": CommitLabel("userMetadata", "DESCRIBE HISTORY {table}", "userMetadata"),
}


@dataclass(frozen=True)
class Table:
    """A file-based table registered in the catalog as ``[catalog.]database.table``."""

    name: str
    folder: FileTable

    def __post_init__(self) -> None:
        _validate_table_name(self.name)

    def create(self, spark: SparkSession) -> None:
        """Create the database and table if they don't exist, without copying files or registering partitions."""
        file_table = self.folder
        fs = FileSystemClient(spark, self.folder.path)
        location = fs.qualified(file_table.path)
        fs.make_folder(location)
        if spark.catalog.tableExists(self.name):
            if (
                fs.qualified(
                    registered_location := _describe_table(spark, self.name)["Location"]
                )
                != location
            ):
                raise ValueError(
                    f"{self.name} is already registered for {registered_location}, not {location}"
                )
            return
        # Give the database its own directory, because dropping a database deletes its location.
        database = self.name.rpartition(".")[0]
        database_location = f"{location.rpartition('/')[0]}/{database}.db"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(database_location)}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(self.name)} ({file_table.schema.toDDL()}) USING {file_table.format} "
            f"PARTITIONED BY ({file_table.date_column}) LOCATION {_quote_literal(location)}"
        )

    def register(self, spark: SparkSession) -> None:
        """Create the table if it doesn't exist and sync its partitions with storage. All use the table's schema."""
        self.create(spark)
        spark.sql(f"MSCK REPAIR TABLE {_quote_identifier(self.name)} SYNC PARTITIONS")

    def redefine(self, spark: SparkSession) -> None:
        """Like ``register``, but recreate the catalog entry if the schema has changed. Data files are untouched."""
        self.create(spark)
        if _find_mismatched_columns(spark, self.name, self.folder.schema):
            if _describe_table(spark, self.name)["Type"] != "EXTERNAL":
                raise ValueError(
                    f"{self.name} can't be given other columns, because the catalog owns its files"
                )
            spark.sql(f"DROP TABLE {_quote_identifier(self.name)}")
        self.register(spark)

    def append(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        audit_fn: AuditFn | None = None,
    ) -> bool:
        """Append rows and register new partitions, all or nothing. Return False if ``batch_id`` was already appended."""
        spark = df.sparkSession
        self.create(spark)
        if not (
            appended := self.folder.append(
                df, batch_id, partial(self._list_new_dates, spark), audit_fn
            )
        ):
            self._list_new_dates(spark)
        return appended

    def published_batches(self, spark: SparkSession) -> set[str]:
        """Recover any interrupted commit, then return the IDs of all fully committed batches."""
        self.create(spark)
        appender = self.folder.appends(spark, partial(self._list_new_dates, spark))
        appender.settle()
        return appender.batch_ids()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table by name in its declared column order, since the catalog puts the partition column last."""
        return spark.table(self.name).select(*self.folder.schema.names)

    def current_rows(self, spark: SparkSession) -> DataFrame:
        """Recover any interrupted write, then read the table. The result is empty if nothing has been written yet."""
        self.folder.recover(spark)
        return self.folder.read(spark)

    def _list_new_dates(self, spark: SparkSession) -> None:
        quoted_name = _quote_identifier(self.name)
        registered_dates = parse_partition_dates(
            row[0] for row in spark.sql(f"SHOW PARTITIONS {quoted_name}").collect()
        )
        if new_dates := self.folder.dates(spark) - registered_dates:
            values = (
                _quote_literal(day.isoformat()) if day else "NULL" for day in new_dates
            )
            partition_specs = " ".join(
                f"PARTITION ({self.folder.date_column} = {value})" for value in values
            )
            spark.sql(f"ALTER TABLE {quoted_name} ADD IF NOT EXISTS {partition_specs}")
        spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class CatalogTable:
    """An append-only, catalog-managed gold table named ``[catalog.]database.table``.

    A missing table is created in the ``provider`` format, and a missing database at ``database_location`` if given.
    ``label`` is required for transactional formats not in ``COMMIT_LABELS``. Concurrent writers are not supported.
    """

    name: str
    provider: str = "parquet"
    database_location: str | None = None
    label: CommitLabel | None = None

    def __post_init__(self) -> None:
        _validate_table_name(self.name)

    def register(
        self, spark: SparkSession, first_rows: DataFrame | None = None
    ) -> None:
        """Create the table from ``first_rows`` if it doesn't exist. Otherwise only validate its schema."""
        location_clause = (
            f" LOCATION {_quote_literal(self.database_location)}"
            if self.database_location
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name.rpartition('.')[0])}{location_clause}"
        )
        if not spark.catalog.tableExists(self.name):
            initial_df = (
                create_empty_df(spark, GOLD_SCHEMA)
                if first_rows is None
                else first_rows.to(GOLD_SCHEMA).hint("rebalance", "quake_date")
            )
            initial_df.writeTo(self.name).using(self.provider).partitionedBy(
                "quake_date"
            ).create()
        elif mismatched_columns := _find_mismatched_columns(
            spark, self.name, GOLD_SCHEMA
        ):
            raise ValueError(
                f"{self.name} doesn't fit the gold columns: {mismatched_columns}"
            )

    def append(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        audit_fn: AuditFn | None = None,
    ) -> bool:
        """Append rows by column name, all or nothing. Return False if ``batch_id`` was already appended.

        Transactional formats commit the batch ID with the rows and remember it for as long as that commit is retained.
        Spark's commit of plain files can fail partway undetected, so those are staged first and then moved into place.
        """
        spark = df.sparkSession
        if file_backed_table := self.as_files(spark):
            return file_backed_table.append(df, batch_id, audit_fn)
        if batch_id and batch_id in self.published_batches(spark):
            return False
        if audit_fn:
            audit_fn(df := materialize(df))
        write_options = {self._label(spark).option: batch_id} if batch_id else {}
        df.writeTo(self.name).options(**write_options).append()
        return True

    def published_batches(self, spark: SparkSession) -> set[str]:
        """Recover any interrupted commit, then return the IDs of all fully committed batches."""
        if file_backed_table := self.as_files(spark):
            return file_backed_table.published_batches(spark)
        label = self._label(spark)
        commits_df = spark.sql(label.history.format(table=_quote_identifier(self.name)))
        return {
            row[0]
            for row in commits_df.selectExpr(f"{label.column} AS label")
            .dropna()
            .collect()
        }

    def as_files(self, spark: SparkSession) -> Table | None:
        """Return this table as a file-based ``Table``, or None if it doesn't use a plain file format.

        The journal is stored under the table's location, so it is dropped with the table.
        """
        self.register(spark)
        details = _describe_table(spark, self.name)
        if (provider := details.get("Provider", "").lower()) not in FILE_FORMATS:
            return None
        return Table(
            self.name,
            gold_file_table(
                details["Location"], provider, f"{details['Location']}/_journal"
            ),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name).select(*GOLD_SCHEMA.names)

    def current_rows(self, spark: SparkSession) -> DataFrame:
        if file_backed_table := self.as_files(spark):
            file_backed_table.folder.recover(spark)
            file_backed_table._list_new_dates(spark)
        return self.read(spark)

    def _label(self, spark: SparkSession) -> CommitLabel:
        provider = (
            _describe_table(spark, self.name).get("Provider", self.provider).lower()
        )
        if label := self.label or COMMIT_LABELS.get(provider):
            return label
        raise ValueError(
            f"{self.name} can't take a named batch: say how {provider} labels a commit"
        )


GoldTable = Table | CatalogTable


def _validate_table_name(name: str) -> None:
    if not re.fullmatch(r"(\w+\.){1,2}\w+", name):
        raise ValueError(
            f"expected a name such as database.table or catalog.database.table, got {name!r}"
        )


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"not a plain name: {name!r}")
    return ".".join(f"`{part}`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(
            f"DESCRIBE TABLE EXTENDED {_quote_identifier(name)}"
        ).collect()
    }


def _find_mismatched_columns(
    spark: SparkSession, name: str, schema: StructType
) -> list[str]:
    expected_dtypes = {(field.name, field.dataType.simpleString()) for field in schema}
    return sorted(
        {
            column
            for column, _ in expected_dtypes.symmetric_difference(
                spark.table(name).dtypes
            )
        }
    )


def processed_table(name: str, path: str) -> Table:
    return Table(name, FileTable(path, PROCESSED_SCHEMA, "quake_date"))


def gold_table(name: str, path: str, provider: str = "parquet") -> Table:
    return Table(name, gold_file_table(path, provider))


def write_processed(df: DataFrame, table: Table) -> None:
    """Overwrite the entire processed layer, so that no stale partitions remain."""
    table.folder.overwrite(df)


def read_processed(spark: SparkSession, table: Table) -> DataFrame:
    """Read the processed files with their stored schema, which the audit validates. The directory must exist."""
    file_table = table.folder
    if not file_table.exists(spark):
        raise FileNotFoundError(f"there is no processed layer at {file_table.path}")
    if not file_table.dates(spark):
        return file_table.read(spark)
    stored_df = spark.read.parquet(file_table.path)
    return stored_df.withColumn(
        file_table.date_column, col(file_table.date_column).cast("date")
    )


def append_gold(
    df: DataFrame,
    table: GoldTable,
    batch_id: str | None = None,
    audit_fn: AuditFn | None = None,
) -> bool:
    """Append the gold columns of ``df``, matched by name, after creating or validating the table.

    Return False without writing if ``batch_id`` was already published.
    """
    if not (appended := table.append(df.to(GOLD_SCHEMA), batch_id, audit_fn)):
        log.warning(
            "run %s has been published before; nothing was added to %s",
            batch_id,
            table.name,
        )
    return appended


def read_gold(
    spark: SparkSession, name: str, time_range: TimeRange | None = None
) -> DataFrame:
    """Read a gold table or view from any catalog, optionally filtered to a time range on ``quake_time`` alone.

    Partitioned file-based tables are pruned using their stored time bounds. Other tables rely on their own statistics.
    """
    gold_df = spark.table(name).select(*GOLD_SCHEMA.names)
    if time_range is None:
        return gold_df
    details = _describe_table(spark, name)
    if (
        details.get("Provider", "").lower() in FILE_FORMATS
        and "# Partition Information" in details
    ):
        return filter_time_range(
            gold_df, time_range, gold_file_table(details["Location"]).bounds(spark)
        )
    return gold_df.filter(time_range.contains("quake_time"))
