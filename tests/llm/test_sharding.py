import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, read_rows, has_python_udf
from tremorlake.llm import queries
from tremorlake.llm.sharding import assign_shards, text_size, write_shards


def expected_shard_assignments(sizes, n_shards):
    total = sum(sizes)
    prefix_sum = 0
    shard_counts = Counter()
    for size in sizes:
        shard = (2 * prefix_sum + size) * n_shards // (2 * total)
        yield shard, shard_counts[shard]
        shard_counts[shard] += 1
        prefix_sum += size


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize("n_shards", [1, 5, 500])
def test_shard_assignments_match_sequential_prefix_sum(spark, n_shards):
    texts = [*EDGE_CASE_TEXTS, *("é" * (i * 37 % 3_000) for i in range(200))]
    ids = [None, None, *(i // 3 for i in range(len(texts) - 2))]
    sharded_df = assign_shards(
        documents(spark, texts, ids, clashing=True), n_shards, text_size()
    )
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    sort_keys = [
        (-1 if row.doc_id is None else row.doc_id, len((row.text or "").encode()) + 1)
        for row in rows
    ]
    assert (
        len(rows) == len(texts)
        and sort_keys == sorted(sort_keys)
        and not has_python_udf(sharded_df)
    )
    assert [(row.shard, row.slot) for row in rows] == list(
        expected_shard_assignments([size for _, size in sort_keys], n_shards)
    )
    assert {(row["size"], row["part"], row["a.b"]) for row in rows} == {
        ("size", "part", "a.b")
    }


def test_assign_shards_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 8, text_size()).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, ["a"]), 0, lit(1))


def test_written_shards_contain_assigned_documents(spark, tmp_path):
    write_shards(documents(spark, ["abc"] * 12), str(tmp_path / "shards"), 3)
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("doc_id").collect()
    )
    assert [(row.shard, row.slot, row.text) for row in written_rows] == [
        (i // 4, i % 4, "abc") for i in range(12)
    ]


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(sample_dir, "documents")
    }
    rows = sorted(queries.balanced_shards(spark, sample_dir).collect())
    assert [row[:3] for row in rows] == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert [(row.shard, row.slot) for row in rows] == list(
        expected_shard_assignments([row["size"] for row in rows], 8)
    )
