import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    benchmark,
    collect_by_id,
    documents,
    ascii_lower,
    random_text,
    read_rows,
)
from tremorlake.llm import queries
from tremorlake.llm.decontamination import drop_contaminated, find_contamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(texts, items):
    """Yield each text's word count, matched word positions and matched benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 400])
def test_hits_match_brute_force_with_small_vocabulary_and_many_ties(
    spark, broadcast_bytes
):
    rng = random.Random(1)

    def generate_text(n_words):
        return " ".join(rng.choices(["a", "B", "c,"], [8, 3, 1], k=n_words))

    items = [
        (i, generate_text(length))
        for i, length in enumerate([6, 9, 12, 13, 14, 30, 60, 60, 25, 13, 40])
    ]
    items += [
        (20, None),
        (21, "..."),
        (22, "ONE"),
        (None, "same text"),
        items[5],
        (5, "w7 w8 w9"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randrange(80)) for _ in range(200)),
        "a " * 3_000,
    ]
    docs_df = documents(spark, texts, clashing=True)
    actual = collect_by_id(
        find_contamination(
            docs_df, benchmark(spark, items), broadcast_bytes=broadcast_bytes
        )
    )
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        brute_force_contamination(texts, items)
    ):
        row = actual[doc_id]
        assert [
            position for start, end in row.spans for position in range(start, end)
        ] == hit_positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )


def test_detects_13_word_overlap_at_any_offset_but_not_12(spark):
    item_words = random_text(1, 40, 10**6).split()
    texts = [
        " ".join(item_words[start : start + length])
        for length in (12, 13)
        for start in range(28)
    ]
    actual = collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark(spark, [(1, " ".join(item_words))])
        )
    )
    assert [actual[doc_id].n_hit for doc_id in range(56)] == [0] * 28 + [13] * 28


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = random_text(1, 13)
    texts = [
        f"{item_text} {random_text(2, 247)}",
        f"{item_text} {random_text(2, 248)}",
        None,
        item_text,
        item_text,
    ]
    docs_df = documents(spark, texts, [1, 2, 3, 4, 4], clashing=True)
    benchmark_df = benchmark(spark, [(1, item_text)])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and set(collect_by_id(clean_df)) == {
        2,
        3,
    }
    assert find_contamination(docs_df, benchmark_df).count() == 5


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    item_text = random_text(1, 13)
    clean_text = random_text(2, 13)
    clean_df = drop_contaminated(
        documents(spark, [item_text, clean_text] * 2, [None, None, 1, 1]),
        benchmark(spark, [(1, item_text)]),
    )
    assert {tuple(row) for row in clean_df.collect()} == {
        (None, clean_text),
        (1, clean_text),
    }


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_scans_documents_once_and_merges_long_repeat_into_one_span(
    spark, broadcast_bytes
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    docs_df = documents(spark, ["0 " * 50_000, random_text(1, 99)]).mapInArrow(
        count_rows, "doc_id long, text string"
    )
    benchmark_df = benchmark(
        spark, [(1, "0 " * 5_000), *((i, random_text(i, 40)) for i in range(2, 50))]
    )
    actual = collect_by_id(
        find_contamination(docs_df, benchmark_df, broadcast_bytes=broadcast_bytes)
    )
    assert (
        actual[0].spans,
        actual[0].item_ids,
        actual[1].spans,
        rows_scanned.value,
    ) == ([(0, 50_000)], ["1"], [], 2)


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    assert [
        row.n_hit
        for row in find_contamination(
            documents(spark, ["a"]), benchmark(spark, [])
        ).collect()
    ] == [0]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    actual = collect_by_id(queries.benchmark_contamination(spark, sample_dir))
    items = [
        (item["item_id"], item["text"]) for item in read_rows(sample_dir, "benchmark")
    ]
    for row, (n_words, hits, ids) in zip(
        rows,
        brute_force_contamination([row["text"] for row in rows], items),
        strict=True,
    ):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert actual[row["doc_id"]][1:] == (
            n_words,
            len(hits),
            len(ids),
            digest,
            0 < n_words <= 20 * len(hits),
        )
    assert any(row.contaminated for row in actual.values())
