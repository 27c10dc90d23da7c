"""Tests for matching a corpus against known documents by fingerprint."""

from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import table
from tests.support import bag
from tremorlake.llm.fingerprints import (
    fingerprint_of,
    fingerprint_similarity,
    match_fingerprints,
)


def make_fingerprints_df(spark, rows):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "fingerprint": pa.array([fingerprint for _, fingerprint in rows], pa.string()),
    }
    return table(
        spark,
        columns
        | dict.fromkeys(
            ["known", "run", "likeness"], pa.array(["x"] * len(rows), pa.string())
        ),
    )


def brute_force_best_match(fingerprint, known_rows, min_similarity):
    candidates = [
        (-fingerprint_similarity(fingerprint, other), doc_id)
        for doc_id, other in known_rows
        if fingerprint and other and doc_id is not None
    ]
    neg_score, doc_id = min(candidates, default=(0, None))
    return (doc_id, -neg_score) if -neg_score >= min_similarity else (None, None)


@pytest.mark.parametrize("broadcast_runs", [0, 10**5])
def test_best_matches_equal_brute_force(spark, broadcast_runs):
    rng = Random(1)
    texts = [
        rng.randbytes(size) for size in (0, 3, 200, 900, 1_000, 4_000, 4_100, 300_000)
    ]
    edited_texts = [
        text[: len(text) * eighths // 8] + rng.randbytes(len(text) // 4)
        for text in texts
        for eighths in range(9)
    ]
    known_rows = [
        *enumerate(map(fingerprint_of, texts * 2)),
        (None, fingerprint_of(edited_texts[-1])),
        (99, None),
    ]
    rows = list(enumerate(map(fingerprint_of, texts + edited_texts)))
    rows += [rows[3], (None, rows[4][1]), (999, None)]

    actual = bag(
        match_fingerprints(
            make_fingerprints_df(spark, rows),
            make_fingerprints_df(spark, known_rows),
            0.4,
            broadcast_runs,
        )
    )
    expected = [
        (doc_id, *brute_force_best_match(fingerprint, known_rows, 0.4))
        for doc_id, fingerprint in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert 20 < sum(0 < (score or 0) < 1 for *_, score in actual) < len(edited_texts)


@pytest.mark.parametrize(("n_rows", "n_known"), [(0, 1), (1, 0)])
def test_no_matches_when_either_input_is_empty(spark, n_rows, n_known):
    input_dfs = (
        make_fingerprints_df(spark, [(1, fingerprint_of(b"text"))] * count)
        for count in (n_rows, n_known)
    )
    assert bag(match_fingerprints(*input_dfs)) == [(1, None, None)] * n_rows
