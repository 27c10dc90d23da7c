"""The weather store: a flat directory of JSON records, one per enrichment key.

Each file holds multiple records with the key as a field, and is named after the date its keys share. The rare records
whose timestamp falls on a different date go to separate files marked as misdated. A layout with one ``<key>.json``
file per record is also readable, and both layouts can coexist in one directory.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from tremorlake.functions.events import extract_key_date
from tremorlake.functions.times import parse_record_time, utc_date
from tremorlake.schemas import (
    STORED_WEATHER_RECORD_SCHEMA,
    TEXT,
    WEATHER_RECORD_SCHEMA,
    record,
)
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.folder import Dates, FileTable
from tremorlake.sources.journal import RenameFn, WriteFn
from tremorlake.sources.key_index import INDEX_FOLDER, KeyIndex, KeySpan
from tremorlake.sources.literals import create_empty_df
from tremorlake.together import run_concurrently

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
# These match the file name prefix before the date for multi-record, misdated and single-record files.
_MULTI_RECORD_FILE_PATTERN = rf"day-(?={_DATE_PATTERN}-part-.*\.c\d+\.json$)"
_MISDATED_FILE_PATTERN = rf"day-(?={_DATE_PATTERN}-misdated-part-.*\.c\d+\.json$)"
_SINGLE_RECORD_FILE_PATTERN = rf".*_(?={_DATE_PATTERN}T\d\d-\d\d-\d\d\.json$)"


@dataclass(frozen=True)
class WeatherStore(FileTable):
    """A flat directory of files named by key date, with an embedded ``KeyIndex``."""

    def append(self, df: DataFrame, batch_id: str | None = None) -> bool:
        """Append records and index their keys in one commit. ``df`` is read twice, so materialize it first."""
        spark = df.sparkSession
        index = KeyIndex(spark, self.path)
        with index.following_changes() as is_indexed:

            def write(path: str) -> None:
                index_writes = (
                    [partial(index.write_files, df, f"{path}/keys")]
                    if is_indexed
                    else []
                )
                run_concurrently(
                    spark,
                    partial(self._write_by_day, df, f"{path}/records"),
                    *index_writes,
                )

            self.swaps(spark).settle()
            return self.appends(spark).add(batch_id, write, _get_final_path)

    def rewrite(self, df: DataFrame, file_names: Collection[str] | None = None) -> None:
        """Replace the given files (default: all) with records that have the same keys. Other files are untouched."""
        spark = df.sparkSession
        if file_names is None:
            self._require_only_own_files(spark)
            file_names = FileSystemClient(spark, self.path).names(self.path)
        self.replace_files(
            spark, file_names, partial(self._write_by_day, df), _flatten_path
        )

    def replace_files(
        self,
        spark: SparkSession,
        old_files: Collection[str],
        write: WriteFn,
        rename: RenameFn,
    ) -> None:
        """Replace files with new ones that contain the same keys, so the index stays valid."""
        self.require_settled(spark)
        with KeyIndex(spark, self.path).following_changes():
            self.swaps(spark).replace(old_files, write, rename)

    def _write_by_day(self, df: DataFrame, path: str) -> None:
        labeled_df = df.select(
            *self.schema.names, build_file_label().alias("day")
        ).hint("rebalance", "day")
        self._writer(labeled_df).partitionBy("day").save(path)


def weather_store(path: str) -> WeatherStore:
    return WeatherStore(path, WEATHER_RECORD_SCHEMA, format="json")


def build_file_label() -> Column:
    """Build a record's file label: its key date, plus ``-misdated`` if its timestamp falls on another date.

    The label is null if the key has no recognizable date.
    """
    record_date = utc_date(parse_record_time(col("quake_time"))).cast("string")
    return concat(
        extract_key_date(),
        when(record_date != extract_key_date(), "-misdated").otherwise(""),
    )


def label_in_name(file_name: str) -> str | None:
    """Extract a multi-record file's label (see ``build_file_label``) or a single-record file's key date."""
    match = re.match(
        rf"(?:{_MULTI_RECORD_FILE_PATTERN}|{_MISDATED_FILE_PATTERN}|{_SINGLE_RECORD_FILE_PATTERN})({_DATE_PATTERN}(?:-misdated)?)",
        file_name,
    )
    return match and match[1]


def key_in_name() -> Column:
    """Derive the key from the file name, as a fallback for records without a key field."""
    return regexp_replace(_decode_file_name(), r"\.json\z", "")


def read_weather(
    spark: SparkSession, store: FileTable, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read all records with their ``file_name`` and ``written_at``. The result is empty if the store doesn't exist.

    If ``keys_df`` is given, prune files whose names show that they contain none of its keys.
    """
    if keys_df is None:
        return _read_files(spark, store, lit(True))
    key_dates = [
        row[0]
        for row in keys_df.select(extract_key_date()).distinct().dropna().collect()
    ]
    return _read_files(
        spark,
        store,
        _extract_file_date(
            _MULTI_RECORD_FILE_PATTERN,
            _MISDATED_FILE_PATTERN,
            _SINGLE_RECORD_FILE_PATTERN,
        ).isin("", *key_dates),
    )


def read_weather_for_dates(
    spark: SparkSession, store: FileTable, dates: Dates, others: bool = False
) -> DataFrame:
    """Read a superset of the records timestamped on ``dates``. Misdated and single-record files are never pruned.

    If ``others`` is true, return the exact complement instead.
    """
    file_filter = _extract_file_date(_MULTI_RECORD_FILE_PATTERN).isin(
        "", *(day.isoformat() for day in dates if day)
    )
    return _read_files(spark, store, ~file_filter if others else file_filter)


def _read_files(
    spark: SparkSession, store: FileTable, file_filter: Column
) -> DataFrame:
    store.require_settled(spark)
    if not store.exists(spark):
        return create_empty_df(spark, STORED_WEATHER_RECORD_SCHEMA).withColumn(
            "file_name", lit("")
        )
    columns = {
        "enrichment_key": coalesce("enrichment_key", key_in_name()),
        "written_at": col("_metadata.file_modification_time"),
        "file_name": _decode_file_name(),
    }
    return (
        spark.read.schema(store.schema)
        .json(store.path)
        .filter(file_filter)
        .withColumns(columns)
    )


def read_weather_lines(spark: SparkSession, store: FileTable) -> DataFrame:
    """Read all records as raw text, with ``line`` and ``key_in_name`` columns."""
    store.require_settled(spark)
    if not store.exists(spark):
        return create_empty_df(spark, record(line=TEXT, key_in_name=TEXT))
    return spark.read.text(store.path).select(
        col("value").alias("line"), key_in_name().alias("key_in_name")
    )


def read_weather_stream(spark: SparkSession, store: FileTable) -> DataFrame:
    """Stream the records with their ``file_name``. When a file is replaced, its records are emitted again."""
    store.require_settled(spark)
    FileSystemClient(spark, store.path).make_folder(store.path)
    # A refresh may replace the files of an interrupted batch before it is replayed.
    records = (
        spark.readStream.schema(store.schema)
        .option("ignoreMissingFiles", "true")
        .json(store.path)
    )
    return records.select("*", "_metadata.file_name")


def list_weather_files(spark: SparkSession, store: FileTable) -> DataFrame:
    """List the ``file_name`` of every file currently in the store, without opening any."""
    return (
        spark.read.format("binaryFile").load(store.path).select("_metadata.file_name")
    )


def read_done_keys(
    spark: SparkSession, store: FileTable, span: KeySpan | None = None
) -> DataFrame:
    """Read the keys that are already enriched: all of them, or at least those in ``span``.

    Keys are read from the index. The store is scanned only to rebuild a missing or stale index.
    """
    if not store.exists(spark):
        return create_empty_df(spark, record(enrichment_key=TEXT))
    index = KeyIndex(spark, store.path)
    if not index.is_current():
        index.rebuild(read_weather(spark, store))
    return index.read(span)


def write_weather(
    records: DataFrame, store: FileTable, batch_id: str | None = None
) -> None:
    """Append records, idempotently per ``batch_id``. They must be materialized and their keys new to the store."""
    store.append(records, batch_id)


def _get_final_path(staged: str) -> str:
    subdir, _, relative_path = staged.partition("/")
    return (
        f"{INDEX_FOLDER}/{relative_path}"
        if subdir == "keys"
        else _flatten_path(relative_path)
    )


def _flatten_path(staged: str) -> str:
    return re.sub("[=/]", "-", staged)


def _decode_file_name() -> Column:
    """Decode the file name. Spark percent-encodes it like a URL path, where ``+`` is a literal and not a space."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def _extract_file_date(*prefix_patterns: str) -> Column:
    """Extract the date from the file name, or return an empty string if none of the patterns match."""
    return regexp_extract(
        "_metadata.file_name", rf"\A(?:{'|'.join(prefix_patterns)})({_DATE_PATTERN})", 1
    )
