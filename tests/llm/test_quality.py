import re
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_rows,
)
from tremorlake.llm import queries
from tremorlake.llm.quality import (
    TEXT_METRICS,
    drop_low_quality,
    evaluate_quality,
    order_by_rejections_per_cost,
    plan_rule_order,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def measures_of(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_positions),
    )


def passes_every_rule(text):
    n_words, n_word_chars, n_symbols, n_dup_lines, n_repeated = measures_of(text)
    n_lines = sum(bool(re.search(WORD_PATTERN, line)) for line in text.split("\n"))
    ratio_limits = [
        (n_repeated, 20, n_words),
        (n_symbols, 15, n_word_chars),
        (len(re.findall("[0-9]", text)), 50, n_word_chars),
    ]
    ratio_limits += [(n_words, 50, n_word_chars)] + [(n_dup_lines, 30, n_lines)] * (
        n_dup_lines > 1
    )
    return n_words >= 10 and all(
        100 * count <= max_percent * total for count, max_percent, total in ratio_limits
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "x\n \nx\n \nx\r\n#|<",
        "a b c d e f a b c d e g",
    ]
    results = collect_by_id(
        evaluate_quality(documents(spark, texts, clashing=True), measures=TEXT_METRICS)
    )
    assert [
        tuple(results[doc_id][name] for name in TEXT_METRICS)
        for doc_id in range(len(texts))
    ] == list(map(measures_of, texts))
    assert (results[0].kept, results[0].rejected_by) == (False, "too_few_words")


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = random_text(1, 40).split()
    texts_by_rule = {
        None: " ".join(words),
        "too_few_words": "only three words",
        "repeated_phrases": " ".join(words + words[:10]),
        "repeated_lines": "\n".join(
            line for word in words[:8] for line in (word, "next page")
        ),
        "mostly_symbols": "### ".join(words),
        "mostly_digits": " ".join(f"{i}12345" for i in range(40)),
        "word_fragments": " ".join("abcdefghijklmnopqrstuvwxyz"),
    }
    results = collect_by_id(
        evaluate_quality(documents(spark, list(texts_by_rule.values())))
    )
    assert [
        results[doc_id].rejected_by for doc_id in range(len(texts_by_rule))
    ] == list(texts_by_rule)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    # The third rule rejects as many documents as the second, but adds no new rejections.
    costs = [10.0, 1.0, 1.1, 0.1]
    trials = [
        ([True, False, False, False], costs),
        ([False, True, True, False], costs),
        ([False] * 4, costs),
    ]
    assert order_by_rejections_per_cost(trials, 4) == [1, 0, 3, 2]


def test_rules_short_circuit_after_first_rejection(spark):
    def slow_rule(text):
        assert text.data != b"unsampled", "the cascade went on after a rejection"
        return sum(range(200_000)) < 0

    rules = {"slow": slow_rule, "short": lambda text: text.n_words < 2}
    assert plan_rule_order(documents(spark, ["short", "two words"] * 5), rules) == [
        "short",
        "slow",
    ]
    ordered_rules = dict(reversed(rules.items()))
    assert (
        drop_low_quality(
            documents(spark, ["unsampled", "two words"]), ordered_rules, sample_size=0
        ).count()
        == 1
    )


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark):
    df = documents(
        spark,
        [random_text(1, 30), random_text(1, 30), None, random_text(2, 30)],
        [1, 1, 2, None],
        clashing=True,
    )
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}
    assert (
        drop_low_quality(df.limit(0)).count()
        == evaluate_quality(df.limit(0)).count()
        == 0
    )


def test_sample_corpus_retains_high_quality_documents(spark, sample_dir):
    results = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    for document in read_rows(sample_dir, "documents"):
        row = results[document["doc_id"]]
        assert tuple(row[name] for name in TEXT_METRICS) == measures_of(
            document["text"]
        )
        assert not (row.base_failed and row.kept) and row.kept == passes_every_rule(
            document["text"]
        )
    high_quality_rows = [
        results[label["doc_id"]]
        for label in read_rows(sample_dir, "labels")
        if label["quality"] == 1
    ]
    assert all(row.kept for row in high_quality_rows if not row.base_failed)
