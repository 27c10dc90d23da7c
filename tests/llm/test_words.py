import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, documents, ascii_lower
from tremorlake.llm.arrays import merge_spans
from tremorlake.llm.documents import lookup_side
from tremorlake.llm.words import (
    LOWER_ALPHANUMERIC,
    NOT_SPACE,
    split_batches_by_size,
    split_words,
)


@pytest.mark.parametrize("letters", [NOT_SPACE, LOWER_ALPHANUMERIC])
@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.none() | st.text(st.sampled_from("aB1_ \n\x0b\x00é \U0001f600"))),
    skip=st.integers(0, 3),
)
def test_split_words_matches_regex_on_sliced_arrays(letters, texts, skip):
    words = split_words(pa.array(texts, pa.string())[skip:], letters)
    actual = [
        words.vocabulary.take(words.codes[start:end]).to_pylist()
        for start, end in pairwise(words.bounds)
    ]
    assert actual == [
        re.findall(letters.decode() + "+", ascii_lower(text)) for text in texts[skip:]
    ]


def test_split_batches_preserves_rows_and_order():
    batch = pa.record_batch({"text": pa.array(EDGE_CASE_TEXTS)})
    sub_batches = list(split_batches_by_size([batch, batch.slice(0, 0)], max_bytes=20))
    assert len(sub_batches) > 3
    assert [
        text for sub_batch in sub_batches for text in sub_batch["text"].to_pylist()
    ] == EDGE_CASE_TEXTS


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    rows = [([],), ([(9, 12), (0, 8), (1, 2), (3, 4), (12, 13), (20, 21)],)]
    spans_df = spark.createDataFrame(
        rows, "spans array<struct<start: long, end: long>>"
    )
    assert [row[0] for row in spans_df.select(merge_spans(col("spans"))).collect()] == [
        [],
        [(0, 8), (9, 13), (20, 21)],
    ]


def test_lookup_table_gets_broadcast_hint_only_within_row_limit(spark):
    ids_df = documents(spark, ["a", "b", "c"]).select("doc_id")
    has_broadcast_hint = [
        "broadcast"
        in lookup_side(ids_df, max_rows)._jdf.queryExecution().analyzed().toString()
        for max_rows in (3, 2)
    ]
    assert has_broadcast_hint == [True, False]
