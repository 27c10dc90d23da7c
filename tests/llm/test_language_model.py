import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, read_rows
from tremorlake.llm import queries
from tremorlake.llm.language_model import (
    END,
    FIRST_WORD,
    RARE,
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tremorlake.llm.log_bilinear import TreeLevel, LogBilinear


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            score, rel=1e-9, abs=1e-8
        )


def reference_logits(network, context):
    """Compute the logits of all nodes at each tree level in double precision."""
    sizes = [len(level.counts) for level in network.levels]
    inputs, *outputs, projections = np.split(
        network.rows.astype(float), np.cumsum([sizes[0], *sizes])
    )
    return [
        vectors @ (inputs[list(context)].ravel() @ projections) for vectors in outputs
    ]


def next_token_probabilities(network, context):
    probabilities = np.ones(1)
    for level, logits in reversed(
        list(zip(network.levels, reference_logits(network, context), strict=True))
    ):
        weights = level.counts * np.exp(logits)
        probabilities = (
            weights
            * (probabilities / np.bincount(level.parents, weights))[level.parents]
        )
    return probabilities


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    word_level = TreeLevel(np.array([5.0, 4, 3, 2, 1]), np.array([0, 2, 5]))
    levels = [word_level, TreeLevel(word_level.totals, np.array([0, 2]))]
    contexts = rng.integers(0, 5, (2, 3, 2))
    targets = np.array([[0, 1, 1], [4, 2, 2]])
    mask = np.ones((2, 3), bool)
    noise, mask[1, 2] = np.array([[[1, 0], [3, 3]], [[0, 1], [0, 0]]]), False
    params = rng.normal(0, 0.5, LogBilinear.untrained(levels, 2, 3, 0).rows.shape)

    def objective(values):
        total = 0
        for group, position in np.argwhere(mask):
            word_logits, class_logits = reference_logits(
                LogBilinear(levels, values, values[:, 0]), contexts[group, position]
            )
            target_logits = np.array(
                [word_logits[targets[group, position]], class_logits[group]]
            ) - np.log(2)
            noise_logits = np.append(
                word_logits[noise[0, group]], class_logits[noise[1, group]]
            ) - np.log(2)
            total -= (
                np.logaddexp(0, -target_logits).sum()
                + np.logaddexp(0, noise_logits).sum()
            )
        return total

    steps = 0.01 * np.eye(params.size).reshape(-1, *params.shape)
    analytic_grad = np.zeros_like(params)
    network = LogBilinear(levels, params, params[:, 0])
    np.add.at(analytic_grad, *network.slopes(contexts, targets, mask, noise))
    numeric_grad = [
        (objective(params + step) - objective(params - step)) / 0.02 for step in steps
    ]
    assert analytic_grad.ravel() == pytest.approx(numeric_grad, abs=1e-3)


def test_scores_match_reference_and_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    known_words = ["the", "of", "aax", "aay", "bbx", "bby", "ccx", "long" * 10]
    corpus = [
        " ".join(rng.choices(known_words, [9, 8, 5, 4, 2, 2, 1, 6], k=8))
        for _ in range(200)
    ]
    config = TrainingConfig(
        vocabulary=3, branching=2, context=2, frequent_words=14, copy_tokens=(300, 400)
    )
    model = train_language_model(documents(spark, corpus), config)
    counts = Counter(" ".join(corpus).split())
    token_ids = {None: END} | {
        word: FIRST_WORD + i
        for i, word in enumerate(model.vocabulary.words.to_pylist()[:3])
    }
    rare_counts = {
        word: counts[word] + 0.5
        for word in [*known_words, "unseen"]
        if word not in token_ids
    }

    def probability(token, prefix):
        context = [
            token_ids.get(word, RARE) for word in [*prefix[::-1], None, None][:2]
        ]
        probs = next_token_probabilities(model.network, context)
        return (
            probs[token_ids[token]]
            if token in token_ids
            else probs[RARE] * rare_counts[token] / sum(rare_counts.values())
        )

    assert sum(
        probability(token, ["of", "ccx"]) for token in [*token_ids, *rare_counts]
    ) == pytest.approx(1)
    texts = [text.split() for text in [*corpus[:5], "", "unseen the"]]
    actual = collect_by_id(
        score_documents(documents(spark, [" ".join(words) for words in texts]), model)
    )
    expected = [
        sum(math.log10(probability(t, words[:i])) for i, t in enumerate([*words, None]))
        for words in texts
    ]
    assert [actual[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        expected, abs=1e-4
    )


def test_model_learns_word_order(spark):
    cycle = [f"w{i}" for i in range(12)] * 6
    corpus_df = documents(spark, [" ".join(cycle[i % 12 :]) for i in range(1_500)])
    model = train_language_model(corpus_df, TrainingConfig(epochs=2))
    scores = collect_by_id(
        score_documents(
            documents(spark, [" ".join(cycle), " ".join(reversed(cycle))]), model
        )
    )
    assert (
        scores[0].score > scores[0].unigram_score / 4
        and scores[1].score < scores[1].unigram_score
    )


@pytest.mark.parametrize("training", [EDGE_CASE_TEXTS[1:], [None], []])
def test_edge_case_counts_are_exact_with_broadcast_or_join(spark, training):
    model = train_language_model(
        documents(spark, training, clashing=True), TrainingConfig(frequent_words=7_600)
    )
    texts = [*EDGE_CASE_TEXTS, "unseen ONE"]
    rows = score_documents(
        documents(spark, texts * 2, [*range(len(texts))] * 2, clashing=True), model
    ).collect()
    expected = list(unigram_scores(training, texts))
    assert [row[1:4] for row in sorted(rows)] == [
        stats for stats in expected for _ in range(2)
    ]
    assert all(-math.inf < row.score <= 0 for row in rows)
    assert score_documents(documents(spark, []), model).count() == 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    actual = collect_by_id(queries.language_model_scores(spark, sample_dir))
    train_texts = [
        row["text"] for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 != 1
    ]
    scored = [actual[row["doc_id"]] for row in rows]
    expected = unigram_scores(train_texts, [row["text"] for row in rows])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in scored] == list(
        expected
    )
    assert {row.train_tokens for row in scored} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    held_out = [row for row in scored if row.held_out]
    assert len(held_out) == len(rows) - len(train_texts)
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_training_is_robust_to_many_partitions_and_model_replicas(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    train_df = docs_df.filter("doc_id % 5 != 1")
    held_out_df = docs_df.filter("doc_id % 5 = 1")

    def compute_gain(n_partitions, config=TrainingConfig()):
        scores_df = score_documents(
            held_out_df,
            train_language_model(train_df.repartition(n_partitions), config),
        )
        return scores_df.selectExpr(
            "sum(score - unigram_score) / sum(n_tokens)"
        ).first()[0]

    baseline_gain = compute_gain(1)
    assert (
        compute_gain(128) > 0.8 * baseline_gain
        and compute_gain(8, TrainingConfig(copy_tokens=(20_000, 20_000)))
        > 0.5 * baseline_gain
        > 0.05
    )
