import math
import os
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_rows
from tremorlake.llm import queries
from tremorlake.llm.packing import (
    best_two_fit,
    tokenize_and_chunk,
    pack_documents,
    pack_chunks,
)
from tremorlake.llm.tokens import DEFAULT_TOKENIZER, Encoder

TOKENIZER_EDGE_CASES = [
    "a<|endoftext|>b <|startoftext|>",
    "e ́ é ΟΔΟΣ ΟΔΟΣ.",
    "it's 's 12\x85b\x1fc\x00d",
    "<|endof text|> ~",
]


def tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_token_ids(encoder, text):
    return encoder.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [(DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    ref_tokenizer = tokenizer(name)
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES]
    encoder = Encoder(ref_tokenizer.to_str())
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
            encode_token_ids(ref_tokenizer, text) for text in texts
        ]
    assert encoder.works_by_word == by_word


def test_best_two_fit_replaces_smallest_item_with_tighter_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[i] for i in bin_items] for bin_items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_every_item_is_packed_once_and_no_later_item_fits_an_earlier_bin(lengths):
    bins = list(best_two_fit(lengths, 20))
    assert sorted(i for bin_items in bins for i in bin_items) == list(
        range(len(lengths))
    )
    free_space = [20 - sum(lengths[i] for i in bin_items) for bin_items in bins]
    assert min(free_space) >= 0
    assert all(
        lengths[i] > free
        for bin_index, free in enumerate(free_space)
        for bin_items in bins[bin_index + 1 :]
        for i in bin_items
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_best_two_fit_matches_brute_force_pair_search(lengths):
    remaining = sorted(lengths, reverse=True)
    expected = []
    while remaining:
        bin_items = []
        while candidates := [
            length for length in remaining if sum(bin_items) + length <= 20
        ]:
            bin_items.append(remaining.pop(remaining.index(max(candidates))))
        while pairs := [
            p
            for p in combinations(remaining, 2)
            if sum(bin_items) < sum(bin_items[:-1]) + sum(p) <= 20
        ]:
            remaining.append(bin_items.pop())
            bin_items += [
                remaining.pop(remaining.index(length))
                for length in max(pairs, key=lambda p: (sum(p), min(p)))
            ]
            bin_items.sort(reverse=True)
        expected.append(bin_items)
    assert [
        [lengths[i] for i in bin_items] for bin_items in best_two_fit(lengths, 20)
    ] == expected


def test_packed_sequences_preserve_all_document_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        "a " * 63,
        "a " * 64,
        *(random_text(n, n) for n in range(30)),
    ]
    ref_tokenizer = tokenizer()
    chunks = {}
    for sequence in pack_documents(
        documents(spark, texts, clashing=True), capacity=64
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(chunk.length for chunk in sequence.pieces) <= 64
        chunks |= {
            (chunk.doc_id, chunk.piece): ids[chunk.offset : chunk.offset + chunk.length]
            for chunk in sequence.pieces
        }
    expected_tokens = [[*encode_token_ids(ref_tokenizer, text), 0] for text in texts]
    assert chunks == {
        (doc_id, start // 64): ids[start : start + 64]
        for doc_id, ids in enumerate(expected_tokens)
        for start in range(0, len(ids), 64)
    }


def test_packing_handles_duplicate_rows_across_pools_and_empty_input(spark):
    df = documents(spark, ["a b c"] * 90 + [None], [7] * 90 + [None])
    packed_chunks = pack_chunks(
        tokenize_and_chunk(df), capacity=10, pool_size=20
    ).collect()
    assert len(packed_chunks) == 91 and assert_contiguous(packed_chunks, 10) <= 45 + 5
    assert pack_documents(df.limit(0)).count() == 0


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    packed_chunks = queries.packed_pieces(spark, sample_dir).collect()
    ref_tokenizer = tokenizer()
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = np.array([*encode_token_ids(ref_tokenizer, row["text"]), 0], "<u4")
        indexed_chunks = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (row["doc_id"], i, i * 2048, len(chunk), zlib.crc32(chunk))
            for i, chunk in indexed_chunks
        ]
    assert sorted(row[:5] for row in packed_chunks) == sorted(expected)
    assert assert_contiguous(packed_chunks, 2048) <= 1.005 * math.ceil(
        sum(row.length for row in packed_chunks) / 2048
    )
