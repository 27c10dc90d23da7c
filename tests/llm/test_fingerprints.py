import random
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tremorlake.llm.fingerprints import (
    edit_distance,
    fingerprint_documents,
    fingerprint_of,
    likeness,
    fingerprint_similarity,
)

BASE64_ALPHABET = f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/"


def reference_fingerprint(text: bytes) -> str:
    """Compute the block size and both signatures using a rolling hash and a linear search over block sizes."""
    base, rolling_hash, hashes = 0x9E3779B1, 0, []
    for i, byte in enumerate(text):
        rolling_hash = (
            rolling_hash * base
            + byte
            + 1
            - (text[i - 8] + 1 if i >= 8 else 0) * base**8
        ) % 2**32
        hashes.append((rolling_hash ^ rolling_hash >> 15) * base % 2**32)

    def compute_signature(block_size: int) -> str:
        seen, total, characters = set(), 0, []
        for position, value in enumerate(hashes, 1):
            total += value
            if position == len(hashes) or (
                value * block_size < 2**32 and value not in seen
            ):
                characters.append(BASE64_ALPHABET[total % 2**32 >> 26])
                total = 0
            seen.add(value)
        return "".join(characters)

    block_size = next(
        2**n
        for n in range(1, 33)
        if sum(value * 2**n < 2**32 for value in set(hashes)) < 64
    )
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def text_similarity(left: str, right: str) -> float:
    return fingerprint_similarity(
        fingerprint_of(left.encode()), fingerprint_of(right.encode())
    )


def test_edge_cases_and_duplicates_match_bytewise_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 3**seed) for seed in range(8)),
        "refrain " * 2_000,
    ]
    ids = [None, *range(len(texts) - 2), 0]
    actual = fingerprint_documents(
        documents(spark, texts, ids, clashing=True)
    ).collect()
    expected = [reference_fingerprint((text or "").encode()) for text in texts]
    assert [
        (doc_id, fingerprint.rpartition(":")[0]) for doc_id, fingerprint in actual
    ] == list(zip(ids, expected, strict=True))
    assert len({fingerprint for _, fingerprint in actual}) == len(
        {text or "" for text in texts}
    )
    assert max(len(fingerprint) for _, fingerprint in actual) <= 150
    assert fingerprint_documents(documents(spark, [])).count() == 0


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(prev_row[j + 1], row[-1])
            )
    assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("n_words", [60, 600, 30_000])
def test_similarity_decreases_with_edited_fraction_at_any_position(n_words):
    text = random_text(1, n_words)
    unrelated_text = "".join(
        random.Random(2).choices(string.ascii_letters, k=n_words * 10)
    )
    tenth, half = len(text) // 10, len(text) // 2
    assert (
        text_similarity(text, f"shifted {text}") > 0.85
        and text_similarity(text, f"{text[:-3]}end") > 0.9
    )
    assert (
        1
        > text_similarity(text, text[:half] + text[half + tenth :])
        > text_similarity(text, text[:half] + random_text(3, n_words // 2))
        > 0.2
    )
    assert (
        text_similarity(text, unrelated_text) == 0 and text_similarity(text, text) == 1
    )


def test_compares_only_equal_or_adjacent_block_sizes(spark):
    left = "8:abcdefgh:ABCDEF:0"
    expected_scores = {
        "8:abcdefXY:UVW:1": 0.75,
        "16:ABCD:z:1": 0.8,
        "4:zzzz:abcdefgh:1": 1.0,
        "32:ABCDEF:abcdefgh:1": 0.0,
        "8:abcXefgY:z:1": 0.0,
        None: None,
    }
    pairs_df = spark.createDataFrame(
        [(left, right) for right in expected_scores], "ours string, theirs string"
    )
    actual = pairs_df.select(
        likeness("ours", "theirs"), likeness("theirs", "ours")
    ).collect()
    assert [tuple(row) for row in actual] == [
        (score, score) for score in expected_scores.values()
    ]
