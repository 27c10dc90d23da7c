import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_min, transform

from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, read_rows, table
from tremorlake.llm import collocations, queries
from tremorlake.llm.collocations import mine_collocations

COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_words",
    "score",
)


def brute_force_collocations(rows, min_count=10, max_words=3, top_k=2_000):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[i:] for i in range(length)))
                )
    for lang, counts in counts_by_lang.items():
        candidates = {
            ngram: count
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram, count in candidates.items()
            for end in range(len(ngram) + 1)
            for start in range(end)
            if end - start < len(ngram) and 2 * count >= counts[ngram[start:end]]
        }
        scored = []
        for words in candidates.keys() - subsumed:
            splits = [
                (i, counts[words[:i]], counts[words[i:]]) for i in range(1, len(words))
            ]
            score, _, *split_counts = min(
                (10**6 * counts[words] ** 2 // (a * b), i, a, b) for i, a, b in splits
            )
            scored.append(
                (-score, -counts[words], " ".join(words).encode(), *split_counts)
            )
        n_words = sum(count for ngram, count in counts.items() if len(ngram) == 1)
        for rank, (score, count, phrase, *split_counts) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            yield lang, rank, phrase.decode(), -count, *split_counts, n_words, -score


def make_corpus_df(spark, rows):
    columns = {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(["lang", "text"])
    }
    conflicting_columns = dict.fromkeys(
        ["doc_id", "block", "count", "left", "phrase"], pa.nulls(len(rows), pa.int64())
    )
    return table(spark, columns | conflicting_columns)


def test_edge_cases_and_ties_match_brute_force_with_small_blocks(spark):
    rng = random.Random(1)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "￮",
        "\U0001f600",
        "c\x1c",
        "no break",
        "new york city hall",
    ]
    separators = [*[" "] * 12, "\t", "  ", ",", ". ", "\x0b", "\r\n", "?!"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(200)
    ]
    rows = [
        (rng.choice(["en", "en", "EN", "", "und", None]), text)
        for text in [*texts, *EDGE_CASE_TEXTS, "la " * 500]
    ]
    rows += rows[:20]
    actual_df = mine_collocations(
        make_corpus_df(spark, rows), min_count=3, max_words=4, block_bytes=3_000
    ).top(150)
    assert sorted(map(tuple, actual_df.select(*COLUMNS).collect())) == sorted(
        brute_force_collocations(rows, 3, 4, 150)
    )


@pytest.mark.parametrize("rows", [[], [("en", None), (None, "one. " * 20)]])
def test_empty_input_or_no_adjacent_words_returns_no_phrases(spark, rows):
    assert (
        mine_collocations(make_corpus_df(spark, rows)).top().select(*COLUMNS).collect()
        == []
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 10**14
    counts = [
        (large_count - 1, [large_count], [large_count]),
        (large_count, [large_count], [large_count]),
        (10, [3_000, 3_001], [3_000, 3_000]),
    ]
    counts_df = spark.createDataFrame(
        counts, "count long, heads array<long>, tails array<long>"
    )
    min_splits = counts_df.select(
        array_min(transform("heads", collocations._score_split))
    ).collect()
    assert [row[0][:2] for row in min_splits] == [(999_999, 0), (1_000_000, 0), (11, 0)]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = sorted(
        brute_force_collocations(
            (row["lang"], row["text"]) for row in read_rows(sample_dir, "documents")
        )
    )
    assert (
        expected
        and sorted(map(tuple, queries.top_collocations(spark, sample_dir).collect()))
        == expected
    )
