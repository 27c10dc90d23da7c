"""Tests for secret detection and redaction. All credentials in this module are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_rows,
    has_python_udf,
)
from tremorlake.llm import queries
from tremorlake.llm.secrets import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tremorlake.llm.trigrams import build_index, search_index, build_trigram_query

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "X" * 16
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
EXAMPLE_SECRETS = {
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
    "bearer": "Bearer " + "x" * 20,
    "url_password": "https://user:xxxx@example.com",
}


def base_spans(text, whole_matches=False):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, re.I | re.A, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 20),
        ("hex", "[0-9a-f]+", 0, 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, flags, group, min_length in rules
        for match in re.finditer(pattern, text or "", flags)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_brute_force_on_random_fragments(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "toKen",
        ":",
        "=",
        " ",
        '"',
        "abc",
        "é\U0001f600",
        "\n",
    ]
    fragments += [HEX, HEX[:23], ACCESS, ACCESS[:19], "secret=", "token: "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
        f"é token={HEX} " * 3_000,
    ]
    secrets_df = find_secrets(
        documents(spark, texts, list(range(-70, len(texts) - 70)), clashing=True),
        BASE_RULES,
    )
    assert not has_python_udf(secrets_df)
    assert [row.spans for _, row in sorted(collect_by_id(secrets_df).items())] == list(
        map(base_spans, texts)
    )


def test_each_extended_rule_detects_its_example(spark):
    results = collect_by_id(
        find_secrets(
            documents(
                spark, [f"see {example} here" for example in EXAMPLE_SECRETS.values()]
            )
        )
    )
    assert [
        [span.kind for span in results[doc_id].spans]
        for doc_id in range(len(EXAMPLE_SECRETS))
    ] == [[kind] for kind in EXAMPLE_SECRETS]


def test_indexed_search_matches_full_scan_for_all_rules(spark):
    rng = random.Random(2)
    fragments = [
        " ",
        " ",
        "\n",
        "é",
        *(
            variant
            for e in EXAMPLE_SECRETS.values()
            for variant in (e, e[:-1], e[1:], e.upper(), e[:6])
        ),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)]
    results = collect_by_id(find_secrets(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        matches = [
            (rule, match)
            for rule in RULES
            for match in re.finditer(rule.pattern, text, re.A)
        ]
        spans = [
            (rule.kind, *match.span(1))
            for rule, match in matches
            if len(match[1]) >= rule.min_length
        ]
        assert results[doc_id].spans == sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("AKIA[A-Z0-9]+", [{"akia"}]),
        ("(?i:api_?key|token)=.*end", [{"apikey=", "api_key=", "token="}, {"end"}]),
        (r"(?:foo\d+|barn.*)", [{"foo", "barn"}]),
        ("(?:abc|x)", []),
        ("(?:abc)*", []),
        ("[^a]bc", []),
        ("[0-9a-f]{24,}", []),
    ],
)
def test_trigram_query_contains_only_required_literals(pattern, clauses):
    assert build_trigram_query(pattern) == clauses


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if not build_trigram_query(rule.pattern)] == [
        "hex"
    ]


def test_full_index_supports_arbitrary_queries_and_prunes_documents(spark):
    df = documents(spark, ["a Needle", "need, idle", "hay", None], [1, 2, 64, 65])
    index = build_index(df)
    assert search_index(index, {"needle": build_trigram_query("needle")}).collect() == [
        (0, 0b10)
    ]
    results = collect_by_id(find_secrets(df, [SecretRule("hay", "hay")], index))
    assert {doc_id: row.spans for doc_id, row in results.items() if row.spans} == {
        64: [("hay", 0, 3)]
    }


def test_redaction_preserves_rows_columns_and_surrounding_text(spark):
    texts = [
        f'\U0001f600 token = "{HEX}" é {ACCESS}',
        "clean",
        None,
        f"{ACCESS}",
        f"{ACCESS}",
        "",
    ]
    df = documents(spark, texts, [1, 2, 3, None, 1, 4], clashing=True)
    redacted_df = redact_secrets(df)
    expected = [
        '\U0001f600 token = "[REDACTED]" é [REDACTED]',
        "clean",
        None,
        "[REDACTED]",
        "[REDACTED]",
        "",
    ]
    assert redacted_df.columns == df.columns
    assert sorted((row.text for row in redacted_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert redact_secrets(df.limit(0)).count() == 0


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    expected_base_spans = {
        '\U0001f600 PassWord = "abcdef"': "assign:2:20",
        "password = abcde token:abcdef": "assign:17:29",
        f"token={HEX} api_key: {ACCESS}": "assign:0:30,hex:6:30,assign:31:60,access:40:60",
        f"{HEX}apikey=uvwxyz": "hex:0:25,assign:24:37",
        EXAMPLE_SECRETS["bearer"]: "",
        None: "",
    }
    documents(spark, list(expected_base_spans)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = collect_by_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, (text, spans) in enumerate(expected_base_spans.items()):
        counts = [spans.count(rule.kind) for rule in BASE_RULES]
        all_spans = "bearer:7:27" if text == EXAMPLE_SECRETS["bearer"] else spans
        assert results[doc_id][1:] == (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            all_spans,
        )


def test_sample_corpus_spans_match_brute_force(spark, sample_dir):
    results = collect_by_id(queries.secret_spans(spark, sample_dir))
    for document in read_rows(sample_dir, "documents"):
        spans = base_spans(document["text"], whole_matches=True)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        assert results[document["doc_id"]][1:5] == (*counts, digest)
    assert any(row.n_assign for row in results.values())
