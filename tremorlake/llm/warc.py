"""Write web pages to WARC archives and read archives of any size in parallel.

The reader splits files into byte ranges. Each task scans its range for the gzip magic bytes, accepts a candidate only
if it decodes to a WARC record, and emits the records that start within the range. Spark's own readers can't seek, so
tasks access files through Arrow filesystems (local or mounted directories, HDFS, S3, etc.).
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    stack,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.documents import lookup_side
from tremorlake.llm.warc_records import Archive, Record, encode_record, payload_digest
from tremorlake.operators.keyed import join_null_safe
from tremorlake.scratch import materialize
from tremorlake.sources.files import FileSystemClient

SPLIT_BYTES = 32 << 20
COMPRESSION_LEVEL = 4

_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
# Placeholder for a missing URL: WARC requires a target URI on every response and revisit record.
_NO_URL = "about:invalid#no-url"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to an empty ``output_dir``, one file per task.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as a response and the rest as
    revisits that refer to it. Duplicate rows are all written, each with a unique record ID, and a row with a null ID
    is always a response.

    Characters that are invalid in a URI are percent-encoded, and a null or empty URL is replaced by a placeholder that
    reads back as null. Payloads are never truncated, extra columns are ignored regardless of name, and empty input
    produces no files. Each file is written atomically, and a retried task overwrites its own output.
    """
    fs = FileSystemClient(pages.sparkSession, output_dir)
    if fs.names(output_dir):
        raise FileExistsError(f"{output_dir} isn't empty")
    fs.make_folder(output_dir)
    target = fs.qualified(output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    duplicates = lookup_side(
        _find_duplicate_payloads(
            payloads.where(F.length("payload") >= min_revisit_bytes)
        )
    )
    join_condition = (col("page_id") == col("listed_id")) & (
        xxhash64("payload") == col("check")
    )
    records = payloads.join(duplicates, join_condition, "left")
    if not duplicates.where("is_repeated_original").isEmpty():
        records = _deduplicate_originals(records)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        indexed = enumerate(page for batch in batches for page in _iter_rows(batch))
        _write_file(
            target,
            name,
            (
                _encode_gzip_member(target, date, f"{name}-{i}", **page)
                for i, page in indexed
            ),
        )
        yield from ()

    write_df = records.select("page_id", "url", "payload", "refers_to").mapInArrow(
        write_partition, "nothing int"
    )
    write_df.write.format("noop").mode("append").save()


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path``, one row per record. The result is independent of ``split_bytes``.

    The columns are ``file``, ``offset``, ``length`` (compressed), ``headers``, ``record_type``, ``record_id``, ``url``,
    ``page_id``, ``refers_to_record``, ``payload`` and ``payload_digest`` (base32 SHA-1); the last two are null for
    revisits. Corrupt and truncated gzip members are skipped; use ``find_corrupt_ranges`` to list them. An empty
    directory yields no rows. A file compressed as a single gzip stream instead of per record fails the job.
    """
    files = _list_warc_files(spark, path)
    split_starts = sequence(
        lit(0).cast("long"), greatest(col("length") - 1, lit(0)), lit(split_bytes)
    )
    splits = files.select("path", "length", explode(split_starts).alias("start"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / split_bytes), spark.sparkContext.defaultParallelism
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            fs, file_path = _resolve_filesystem(split["path"])
            with fs.open_input_file(file_path) as file:
                archive, start = Archive(file, split["length"]), split["start"]
                yield from _to_record_batches(
                    split["path"],
                    archive.records_starting_in(start, start + split_bytes),
                )

    return splits.repartition(n_partitions).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def find_corrupt_ranges(records: DataFrame, path: str) -> DataFrame:
    """Return the ``file``, ``offset`` and ``length`` of each byte range under ``path`` not covered by ``records``.

    Adjacent corrupt members are merged into one range, and valid archives yield no rows. No files are opened. The
    boundaries of adjacent records cancel out, so only those of corrupt ranges are sorted, regardless of file size.
    """

    def to_boundaries(df: DataFrame, gap_start: Column, gap_end: Column) -> DataFrame:
        return df.select(
            "file",
            stack(lit(2), gap_start, lit(1), gap_end, lit(-1)).alias("offset", "step"),
        )

    files = _list_warc_files(records.sparkSession, path).withColumnRenamed(
        "path", "file"
    )
    offset, length = col("offset"), col("length")
    bounds = to_boundaries(files, lit(0).cast("long"), length).union(
        to_boundaries(records, offset + length, offset)
    )
    unmatched = (
        bounds.groupBy("file", "offset")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
    )
    end = lead(offset).over(Window.partitionBy("file").orderBy(offset))
    return (
        unmatched.withColumn("length", end - offset).where(col("step") > 0).drop("step")
    )


def resolve_revisits(records: DataFrame, *cols: Column | str) -> DataFrame:
    """Return ``page_id``, ``record_type``, ``refers_to`` and the payload ``cols`` for each response and revisit.

    A revisit inherits ``cols`` from the response it references, and ``refers_to`` is that response's page ID. Both are
    null if the response is missing from ``records``. The input is scanned twice, so persist it unless that is cheap.
    """
    is_response = col("record_type") == "response"
    responses = records.where(is_response).select(
        "record_id", "page_id", "record_type", struct(*cols).alias("facts")
    )
    originals = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"), first("facts").alias("facts")
    )
    revisits = records.where(col("record_type") == "revisit").select(
        "page_id", "record_type", "refers_to_record"
    )
    resolved = join_null_safe(revisits, originals, ["refers_to_record"], "left")
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select("page_id", "record_type", "refers_to", "facts.*")


def _list_warc_files(spark: SparkSession, path: str) -> DataFrame:
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.warc.gz"}
    return (
        spark.read.format("binaryFile").load(path, **options).select("path", "length")
    )


def _find_duplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return the revisits and their originals, with the original's page ID as ``refers_to``.

    Only digests are shuffled, so even a payload shared by a third of all pages is never gathered in one partition.
    """
    digest = unhex(sha2("payload", 256)).alias("digest")
    checksum = xxhash64("payload").alias("check")
    digests = materialize(pages.select("page_id", digest, checksum))
    id_ranges = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("earliest")
    )
    joined = join_null_safe(
        digests.dropna(),
        id_ranges.where(col("earliest") < col("refers_to")),
        ["digest"],
    )
    is_repeated_original = count_if(col("page_id") == col("refers_to")) > 1
    per_page = joined.groupBy(col("page_id").alias("listed_id"), "check", "refers_to")
    return per_page.agg(is_repeated_original.alias("is_repeated_original"))


def _deduplicate_originals(records: DataFrame) -> DataFrame:
    """Keep one row of each duplicated original as the revisit target and turn the rest into unreferenced responses.

    Only the duplicated rows are materialized.
    """
    is_duplicate = col("is_repeated_original").eqNullSafe(True)
    duplicates = materialize(
        records.where(is_duplicate).withColumn("copy", monotonically_increasing_id())
    )
    canonical = (
        duplicates.groupBy("refers_to", "check")
        .agg(F.min("copy").alias("copy"))
        .drop("check")
    )
    resolved = (
        duplicates.drop("refers_to")
        .join(lookup_side(canonical), "copy", "left")
        .drop("copy")
    )
    return records.where(~is_duplicate).unionByName(resolved)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, batch.num_rows, 256):
        yield from batch.slice(start, 256).to_pylist()


def _encode_gzip_member(
    archive_uri: str,
    date: str,
    place: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    """Encode a page as a gzipped WARC response or revisit record.

    An original's record ID is derived from its page ID and payload digest, so its revisits can compute the same ID.
    All other record IDs are derived from ``place`` (the file name and row index).
    """
    digest = payload_digest(payload)

    def make_record_id(key: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive_uri}#{key}').urn}>"

    original_key = f"{refers_to}-{digest}"
    is_revisit = refers_to not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(
            place if refers_to is None or is_revisit else original_key
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_CHARACTERS) if url else _NO_URL,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_key) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    non_null_headers = {
        name: value for name, value in headers.items() if value is not None
    }
    return encode_record(non_null_headers, block, COMPRESSION_LEVEL)


def _write_file(output_dir: str, file_name: str, members: Iterator[bytes]) -> None:
    if (first_member := next(members, None)) is None:
        return
    fs, dir_path = _resolve_filesystem(output_dir)
    temp_path = f"{dir_path}/_{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(first_member)
        for member in members:
            file.write(member)
    fs.move(temp_path, f"{dir_path}/{file_name}")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), ":/@"))


def _to_record_batches(
    file_path: str, records: Iterable[Record]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        headers = record.headers
        payload = None if headers.get("warc-type") == "revisit" else record.payload
        page_id = headers.get("page-id", "")
        url = headers.get("warc-target-uri")
        rows.append(
            {
                "file": file_path,
                "offset": record.offset,
                "length": record.end - record.offset,
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "url": None if url == _NO_URL else url,
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "refers_to_record": headers.get("warc-refers-to"),
                "headers": headers,
                "payload": payload,
                "payload_digest": None if payload is None else payload_digest(payload),
            }
        )
        batch_bytes += len(record.block) + 1_000
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
