import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_rows,
)
from tremorlake.llm import near_duplicates, queries
from tremorlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    union_sketch_overlap,
)


def brute_force_near_duplicates(texts, similarity):
    """Return each text's distinct shingle count and the lowest index in its connected component."""
    n = similarity.shingle_words
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(w[start : start + n]) for start in range(max(len(w) - n + 1, 1))}
            if w
            else set()
        )
        for w in word_lists
    ]
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * min(len(a), len(b)) >= similarity.percent * max(len(a), len(b)):
            if 100 * (n_shared := len(a & b)) >= similarity.percent * (
                len(a) + len(b) - n_shared
            ):
                low, high = sorted((component_ids[i], component_ids[j]))
                component_ids = [
                    low if label == high else label for label in component_ids
                ]
    return [
        (len(shingles), label)
        for shingles, label in zip(shingle_sets, component_ids, strict=True)
    ]


def make_adversarial_corpus():
    """Build a corpus of edit chains, clusters straddling the threshold, boilerplate-heavy texts and short texts."""
    rng = random.Random(3)
    texts = list(EDGE_CASE_TEXTS)

    def apply_edits(words, n_edits):
        words = list(words)
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"edit{rng.random()}"
        return words

    chain_words = random_text(1, 200).split()
    texts += [" ".join(chain_words := apply_edits(chain_words, 3)) for _ in range(25)]
    for seed, length in ((2, 300), (3, 45)):
        texts += [
            " ".join(
                apply_edits(
                    random_text(seed, length).split(), rng.randrange(length // 25 + 2)
                )
            )
            for _ in range(50)
        ]
    texts += [
        f"{random_text(4, 80)} {random_text(100 + seed, rng.randrange(25))}"
        for seed in range(50)
    ]
    texts += ["A b", "a  B", "a b c", "a b a b a b a", "b a b a b a"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block"),
    [(SimilarityConfig(), 512), (queries.NEAR_DUPLICATE_SIMILARITY, 6)],
)
def test_clusters_match_brute_force_for_any_block_size(spark, similarity, block):
    texts = make_adversarial_corpus()
    actual = collect_by_id(
        find_near_duplicates(documents(spark, texts, clashing=True), similarity, block)
    )
    assert [
        (actual[i].n_shingles, actual[i].component_id) for i in range(len(texts))
    ] == brute_force_near_duplicates(texts, similarity)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual.values())


def test_skips_comparing_pages_that_share_only_a_template(spark, monkeypatch):
    template = random_text(1, 170)
    texts = [f"{template} {random_text(100 + seed, 30, 10**6)}" for seed in range(240)]
    texts += [f"{text} more" for text in texts[100:110]]
    # Id 239 appears twice: once with a unique page and once with a near duplicate of page 50.
    texts, ids = [*texts, f"{texts[50]} more"], [*range(250), 239]
    original_compare = near_duplicates._compare
    tile_row_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_compare",
        lambda tiles_df, *args: tile_row_counts.append(tiles_df.count())
        or original_compare(tiles_df, *args),
    )
    actual_df = find_near_duplicates(documents(spark, texts, ids), block_documents=8)
    dropped = {
        row.doc_id: row.component_id for row in actual_df.filter("NOT kept").collect()
    }
    assert dropped == {239: 50, **{240 + i: 100 + i for i in range(10)}}
    assert tile_row_counts[1] < tile_row_counts[0]


def test_comparison_cost_scales_linearly_for_two_crawls_of_same_site(
    spark, monkeypatch
):
    original_compare = near_duplicates._compare
    tile_row_counts = Counter()

    def compare_spy(tiles_df, *args):
        tile_row_counts[n_pages] += tiles_df.count()
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    for n_pages in (200, 400):
        pages = [
            f"{random_text(1, 170)} {random_text(100 + seed, 30, 10**6)}"
            for seed in range(n_pages)
        ]
        actual = collect_by_id(
            find_near_duplicates(
                documents(spark, pages + [f"{p} more" for p in pages]),
                block_documents=16,
            )
        )
        assert [actual[doc_id].component_id for doc_id in range(2 * n_pages)] == [
            *range(n_pages)
        ] * 2
    assert tile_row_counts[400] <= 2.2 * tile_row_counts[200] < 4_000


def test_keeps_one_row_when_lowest_id_is_duplicated(spark):
    a, b = random_text(1, 30), random_text(2, 30)
    docs_df = documents(
        spark, [a, a, a, f"{b} z", b, None, None], [1, 1, 2, 3, 3, 4, 4], clashing=True
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        row[:2] for row in deduped_df.collect()
    ) == [(1, a), (3, b), (4, None)]


def test_similarity_threshold_is_inclusive(spark):
    first = random_text(1, 22, 10**6).split()
    second = random_text(2, 22, 10**6).split()
    texts = [" ".join(words) for words in (first, first[:19], second, second[:18])]
    actual = collect_by_id(
        find_near_duplicates(documents(spark, texts), queries.NEAR_DUPLICATE_SIMILARITY)
    )
    assert [actual[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    a, b = random_text(1, 30), random_text(2, 30)
    docs_df = documents(
        spark, [a, a, b, b, a, None, None], [5, 7, 7, 9, None, 1, 2], clashing=True
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        5: 1,
        None: 1,
        1: 1,
        2: 1,
    }
    assert find_near_duplicates(docs_df.limit(0)).count() == 0


def test_union_sketch_overlap_counts_only_bottom_k_hashes_of_union():
    padding = np.iinfo(np.uint64).max
    other_sketches = np.array(
        [[1, 2, 5, 9], [0, 3, 4, 9], [2, padding, padding, padding]], np.uint64
    )
    n_shared, n_sampled = union_sketch_overlap(
        np.array([1, 2, 9, padding], np.uint64), other_sketches
    )
    assert (n_shared.tolist(), n_sampled.tolist()) == ([3, 0, 1], [4, 4, 3])


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    actual = collect_by_id(queries.near_duplicate_classes(spark, sample_dir))
    for row, (n_shingles, root_index) in zip(
        rows,
        brute_force_near_duplicates(
            [row["text"] for row in rows], queries.NEAR_DUPLICATE_SIMILARITY
        ),
        strict=True,
    ):
        assert actual[row["doc_id"]][1:3] == (n_shingles, rows[root_index]["doc_id"])
