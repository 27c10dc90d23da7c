import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit

from tests.llm.support import EDGE_CASE_TEXTS, read_rows
from tremorlake.llm import queries
from tremorlake.llm.warc import (
    find_corrupt_ranges,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tremorlake.llm.warc_records import GZIP_MAGIC, Archive, encode_record

SCHEMA = "page_id long, url string, html string"


def member(name, block, level=6):
    return encode_record({"WARC-Type": "resource", "Name": name}, block, level)


def read_record_names(data, split_bytes):
    starts = range(0, len(data), split_bytes)
    records_per_split = (
        Archive(io.BytesIO(data), len(data)).records_starting_in(
            start, start + split_bytes
        )
        for start in starts
    )
    return [
        record.headers["name"] for records in records_per_split for record in records
    ]


def expected_pages(pages):
    latest_id_by_html = {}
    for page_id, html in sorted(pages):
        latest_id_by_html[html or ""] = page_id
    for page_id, html in pages:
        payload = (html or "").encode()
        original_id = latest_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )


@pytest.mark.parametrize("split", [211, 5_000, 70_000, 10**7])
def test_split_reads_return_each_record_once_and_ignore_embedded_gzip(split):
    rng = random.Random(1)
    # Synthetic payloads stored uncompressed: gzip magic bytes, a plain gzip file, and a nested archive.
    nested_archive = b"".join(member("inner", rng.randbytes(3_000)) for _ in range(30))
    blocks = [
        b"",
        GZIP_MAGIC * 50,
        gzip.compress(b"no record"),
        nested_archive,
        *(rng.randbytes(n * 97) for n in range(20)),
    ]
    data = b"".join(member(str(i), block, level=0) for i, block in enumerate(blocks))
    assert read_record_names(data, split) == [str(i) for i in range(len(blocks))]


@pytest.mark.parametrize("split", [40, 10**6])
def test_skips_corrupt_gzip_members(split):
    # Deliberately corrupted: a flipped bit, garbage between members, and a truncated final member.
    corrupt_member = bytearray(member("broken", b"x" * 100))
    corrupt_member[-6] ^= 1
    data = (
        member("a", b"1")
        + corrupt_member
        + member("b", b"2")
        + b"junk"
        + member("c", b"3")
        + member("cut", b"4")[:-9]
    )
    assert read_record_names(data, split) == ["a", "b", "c"]


def test_rejects_multiple_records_in_one_gzip_member():
    single_member_archive = gzip.compress(
        gzip.decompress(member("a", b"1") + member("b", b"2"))
    )
    with pytest.raises(ValueError, match="member of its own"):
        read_record_names(single_member_archive, 10**6)


def test_edge_case_pages_round_trip_with_revisits(spark, tmp_path):
    pages = list(enumerate([*EDGE_CASE_TEXTS, "a\r\n\r\nWARC/1.1\r\n\r\nb", "one"], -3))
    pages += [pages[3], pages[-1]]
    urls = ["http://example.com/a b\r\nWARC-Type: forged", None, "http://example.com/é"]
    pages_df = spark.createDataFrame(
        [(page_id, urls[page_id % 3], html) for page_id, html in pages], SCHEMA
    ).withColumn("payload", lit(1))
    output_dir = str(tmp_path / "odd name%20")
    write_warc(pages_df, output_dir)

    records_df = read_warc(spark, output_dir, split_bytes=300)
    resolved_df = resolve_revisits(
        records_df, length("payload").alias("size"), "payload_digest"
    )
    actual = resolved_df.select(
        "page_id", "size", "payload_digest", "record_type", "refers_to"
    ).collect()
    assert sorted(actual, key=lambda row: row[0]) == sorted(
        expected_pages(pages), key=lambda row: row[0]
    )
    assert {row.url for row in records_df.select("url").collect()} == {
        "http://example.com/a%20b%0D%0AWARC-Type:%20forged",
        "http://example.com/%C3%A9",
        None,
    }
    files = list(Path(output_dir).iterdir())
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    assert sum(row.length for row in records_df.select("length").collect()) == sum(
        file.stat().st_size for file in files
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_small_payloads_and_null_page_ids_are_not_deduplicated(spark, tmp_path):
    rows = [
        (1, None, "ab"),
        (2, None, "ab"),
        (3, None, "abc"),
        (4, None, "abc"),
        (None, None, "abc"),
    ]
    write_warc(spark.createDataFrame(rows, SCHEMA), str(tmp_path), min_revisit_bytes=3)
    record_types = dict(
        read_warc(spark, str(tmp_path)).select("page_id", "record_type").collect()
    )
    assert record_types == {
        1: "response",
        2: "response",
        3: "revisit",
        4: "response",
        None: "response",
    }


def test_every_record_has_unique_id_and_target_uri(spark, tmp_path):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (2, "http://example.com/", "a"),
        (3, None, "b"),
        (None, None, "a"),
    ] * 5
    rows += [(4, None, "c"), (5, None, "c")]
    write_warc(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    records = read_warc(spark, str(tmp_path)).collect()

    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(records) == len(rows)
    assert all(record.headers["warc-target-uri"] for record in records)
    assert {record.url for record in records} == {None, "http://example.com/"}
    revisits = [
        (row.page_id, records_by_id[row.refers_to_record])
        for row in records
        if row.record_type == "revisit"
    ]
    actual = sorted(
        (page_id, original.page_id, bytes(original.payload))
        for page_id, original in revisits
    )
    assert actual == [(1, 2, b"a")] * 5 + [(4, 5, b"c")]


def test_reports_corrupt_byte_ranges(spark, tmp_path):
    # Deliberately corrupted: garbage before and between members, a truncated final member, and a file with no records.
    valid_member = member("a", b"1")
    truncated_member = member("cut", b"2")[:-9]
    files = {
        "sound": valid_member * 3,
        "mixed": b"xy" + valid_member + b"junk" + valid_member * 2 + truncated_member,
        "junk": b"12345",
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    corrupt_ranges = find_corrupt_ranges(
        read_warc(spark, str(tmp_path), split_bytes=50), str(tmp_path)
    ).collect()
    assert sorted(
        (Path(row.file).name, row.offset, row.length) for row in corrupt_ranges
    ) == [
        ("junk.warc.gz", 0, 5),
        ("mixed.warc.gz", 0, 2),
        ("mixed.warc.gz", 2 + len(valid_member), 4),
        ("mixed.warc.gz", 6 + 3 * len(valid_member), len(truncated_member)),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    output_dir = str(tmp_path / "none")
    write_warc(spark.createDataFrame([], SCHEMA), output_dir)
    assert (
        read_warc(spark, output_dir).count()
        == find_corrupt_ranges(read_warc(spark, output_dir), output_dir).count()
        == 0
    )


def test_sample_pages_round_trip(spark, sample_dir):
    pages = [(row["page_id"], row["html"]) for row in read_rows(sample_dir, "pages")]
    assert set(queries.warc_round_trip(spark, sample_dir).collect()) == set(
        expected_pages(pages)
    )
