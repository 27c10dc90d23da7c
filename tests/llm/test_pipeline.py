import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, benchmark, documents, random_text
from tests.support import settings
from tremorlake.llm.documents import lookup_side
from tremorlake.llm.packing import assemble_sequences
from tremorlake.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark(spark, [(1, random_text(9, 30))]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage_with_broadcast_and_shuffle_joins(
    spark, data_dir, monkeypatch
):
    # The password is a fake test credential.
    text_with_secret = f"{random_text(3, 50)} password: hunter2hunter2"
    texts = [
        random_text(1, 200),
        "too short",
        f"{random_text(1, 200)} more",
        f"{random_text(2, 50)} {random_text(9, 30)}",
        text_with_secret,
        None,
    ]
    docs_df = documents(spark, texts, clashing=True).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_columns = docs_df.columns
        output_df = stage(spark, docs_df, data_dir)
        docs_df = spark.createDataFrame(output_df.toArrow())
        assert docs_df.columns == input_columns
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_per_stage == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4]]
    redacted_row = docs_df.filter("doc_id = 4").first()
    assert redacted_row.text.endswith(
        "password: [REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)

    monkeypatch.setattr(lookup_side, "__defaults__", (0,))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (sequence,) = assemble_sequences(corpus_pipeline.run(spark, data_dir)).collect()
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    texts_by_id = dict(docs_df.select("doc_id", "text").collect())
    expected_tokens = [
        [
            *tokenizer.encode(
                texts_by_id.pop(chunk.doc_id), add_special_tokens=False
            ).ids,
            0,
        ]
        for chunk in sequence.pieces
    ]
    assert (
        not texts_by_id
        and sequence.ids == np.concatenate(expected_tokens).astype("<u4").tobytes()
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [-1, 9, 9]),
        ("near_duplicates", [-1, 0, 1, 2, 3, 4, 5, 7, 8, 9]),
        *(
            (name, [-1, *range(10), 9])
            for name in ("decontamination", "secret_redaction", "packing")
        ),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, ids):
    df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *[random_text(1, 40)] * 3],
        [*range(10), 9, None],
        clashing=True,
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, df, data_dir).filter(
        "piece = 0" if name == "packing" else "true"
    )
    assert (
        sorted(row[0] for row in result_df.selectExpr("coalesce(doc_id, -1)").collect())
        == ids
    )
    assert stage(spark, df.limit(0), data_dir).count() == 0
