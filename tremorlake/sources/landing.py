"""The raw layer: uncompressed JSON Lines files in ``yyyy/MM/dd`` directories by arrival date.

Lines are stored as received, without a sequence number. The file layout preserves delivery order instead: file names
sort in delivery order, and the lines within each file are written in that order.
"""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from tremorlake.functions.scan_order import exclusive_running_sum
from tremorlake.functions.times import DAY, parse_reading_time, time_bucket, utc_date
from tremorlake.schemas import FEATURE_SCHEMA
from tremorlake.sources.appends import IdempotentAppender
from tremorlake.sources.files import FileSystemClient, literal_path, make_file_timestamp
from tremorlake.sources.followers import register_consumer
from tremorlake.sources.swaps import FileReplacements

MAX_BYTES_PER_BATCH = 16 << 30
# Compacted files are named with this prefix and a timestamp, so they sort before any file that lands later.
MERGED_PREFIX = "0-merged-"

_STAGED_FILE_PATTERN = re.compile(
    r"ingest_date=(\d+)-(\d\d)-(\d\d)/part-(\d+)-(.+)\.c(\d+)\.txt"
)
_PATH_DATE_PATTERN = r".*/(\d{4}/\d\d/\d\d)/"

# Readers strip a byte-order mark at the start of a file, so a line's leading BOMs are escaped by doubling them.
_BOM = "\ufeff"


def write_landing(
    lines_df: DataFrame, path: str, batch_id: str | None = None, lines_per_file: int = 0
) -> bool:
    """Append ``(delivery_id, arrived_at, line)`` rows without validation or deduplication. Idempotent per ``batch_id``.

    Range partitioning spreads a high-volume date across tasks and numbers their files in delivery order. By default
    each task writes one file per date.
    """
    spark = lines_df.sparkSession
    sort_cols = ["ingest_date", "delivery_id"]
    escaped_line = escape_leading_bom(col("line")).alias("line")
    dated_df = lines_df.select(
        utc_date("arrived_at").alias("ingest_date"), "delivery_id", escaped_line
    )
    sorted_df = (
        dated_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("delivery_id")
    )
    writer = sorted_df.write.partitionBy("ingest_date").options(
        compression="none", maxRecordsPerFile=lines_per_file
    )
    timestamp = make_file_timestamp()

    def to_target_path(staged_path: str) -> str:
        year, month, day, task_id, job_id, file_index = _STAGED_FILE_PATTERN.fullmatch(
            staged_path
        ).groups()
        return f"{year}/{month}/{day}/events-{timestamp}-{task_id:0>9}-{file_index:0>9}-{job_id}.json"

    return IdempotentAppender(spark, path).add(batch_id, writer.text, to_target_path)


def escape_leading_bom(line: Column) -> Column:
    return _replace_bom(line, rf"\A{_BOM}+", "$0$0")


def read_landed_batch(
    spark: SparkSession, path: str, batch_id: str
) -> DataFrame | None:
    """Read the lines landed under ``batch_id``, or all lines of its dates once compacted. Return None if it has none."""
    fs, relative_paths = FileSystemClient(spark, path), IdempotentAppender(
        spark, path
    ).paths_of(batch_id)
    if not all(
        fs.exists(f"{path}/{relative_path}") for relative_path in relative_paths
    ):
        relative_paths = {
            relative_path.rpartition("/")[0] for relative_path in relative_paths
        }
    return read_landed_files(spark, path, relative_paths) if relative_paths else None


def read_landing(
    spark: SparkSession, path: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Recursively read the lines for all dates, or only for ``days``."""
    return read_landed_files(
        spark, path, [""] if days is None else [f"{day:%Y/%m/%d}" for day in days]
    )


def read_landed_files(
    spark: SparkSession, path: str, relative_paths: Iterable[str]
) -> DataFrame:
    """Read the lines of the given files or directories under ``path``."""
    FileReplacements(spark, path).require_settled()
    text_df = spark.read.text(
        [f"{path}/{literal_path(relative_path)}" for relative_path in relative_paths],
        recursiveFileLookup=True,
    )
    return _to_landing_lines(text_df, monotonically_increasing_id())


def read_raw_events(
    spark: SparkSession, path: str, schema: StructType | None = FEATURE_SCHEMA
) -> DataFrame:
    """Read the raw layer as nested features for exploration. ``schema=None`` infers all fields with an extra scan.

    Spark's JSON reader is lenient about types and trailing text, so the jobs use ``parse_event_lines`` instead.
    """
    return spark.read.json(path, schema, recursiveFileLookup=True)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream the landed lines, processing any backlog in micro-batches of ``batch_bytes``, oldest files first.

    As in batch reads, ``delivery_id`` orders lines by file and position in the file. Pass the stream's ``checkpoint``
    if the layer is ever compacted, so that each line is read exactly once. Otherwise compacted lines are read again.
    """
    text_df = spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(
        path, recursiveFileLookup=True
    )
    if checkpoint:
        file_name = col("_metadata.file_name")
        first_started_at = register_consumer(spark, path, checkpoint)
        text_df = text_df.filter(
            ~file_name.startswith(MERGED_PREFIX)
            | (file_name < MERGED_PREFIX + first_started_at)
        )
    return _to_landing_lines(
        text_df,
        exclusive_running_sum(
            lit(1), "_metadata.file_path", "_metadata.file_block_start"
        ),
    )


def _to_landing_lines(text_df: DataFrame, order_in_file: Column) -> DataFrame:
    """Add delivery metadata to each line.

    ``arrived_at`` is the file's modification time, or the start of its directory's date if modified on another day.
    """
    metadata = col("_metadata")
    modified_at = metadata["file_modification_time"]
    date_dir = regexp_extract(metadata["file_path"], _PATH_DATE_PATTERN, 1)
    day_start = parse_reading_time(concat(translate(date_dir, "/", "-"), lit("T00:00")))
    return text_df.select(
        struct(
            metadata["file_path"],
            metadata["file_block_start"],
            order_in_file.alias("row"),
        ).alias("delivery_id"),
        when(day_start != time_bucket(modified_at, DAY), day_start)
        .otherwise(modified_at)
        .alias("arrived_at"),
        metadata["file_path"].alias("file_path"),
        date_dir.alias("folder"),
        _replace_bom(col("value"), rf"\G{_BOM}{_BOM}?", _BOM).alias("line"),
    )


def read_latest_landing(
    spark: SparkSession, path: str, today: date
) -> DataFrame | None:
    """Read today's lines, falling back to yesterday's. Return None if neither date has any files."""
    fs = FileSystemClient(spark, path)
    for day in (today, today - DAY):
        if fs.sizes(f"{path}/{day:%Y/%m/%d}"):
            return read_landing(spark, path, [day])
    return None


def _replace_bom(line: Column, pattern: str, replacement: str) -> Column:
    return when(
        line.startswith(_BOM), regexp_replace(line, pattern, replacement)
    ).otherwise(line)
