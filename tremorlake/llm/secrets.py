"""Finding and redacting credentials, with built-in functions only.

Each rule's regular expression yields a trigram query. The index answers the queries, and a rule is then run only on
its candidates. A rule that implies no trigram is run on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tremorlake.functions.binding import evaluate_once, let
from tremorlake.llm.arrays import merge_spans, prefix_scan
from tremorlake.llm.documents import all_columns, lookup_side
from tremorlake.llm.trigrams import (
    doc_bitmask,
    doc_block_id,
    build_index,
    query_trigrams,
    search_index,
    build_trigram_query,
)

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A ``secret`` that follows a ``lead``, both regular expressions without capturing groups.

    Matches are leftmost and don't overlap. One whose secret is shorter than ``min_length`` is dropped afterwards.
    A span is the secret alone, which is what redaction needs, or the whole match if it ``includes_lead``.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1
    includes_lead: bool = False

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})({self.secret})"


# Assigned passwords and tokens, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Widely published token formats, key blocks, and credentials in headers and addresses.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{1,32}-----",
    ),
    SecretRule("bearer", r"[A-Za-z0-9._~+/=-]{20,}", lead=r"Bearer\x20+"),
    SecretRule("url_password", r"[^\s/@:]{3,128}(?=@)", lead=r"://[^\s/@:]{1,128}:"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, the ``(kind, start, end)`` of every secret in the whole text.

    Places count code points from 0, end exclusive. Spans are ordered by start, then as the rules are listed, and those
    of different rules may overlap. A null or empty text has none. Repeated rows each get their result, and a row
    without an id is scanned with every rule. Other columns are ignored, and no rows give no rows. ``index`` is a stored
    ``build_index`` of these documents, if there is one.
    """
    return _with_spans(documents.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
    index: DataFrame | None = None,
) -> DataFrame:
    """Every row, with one ``placeholder`` in its text for each run of secrets. Other texts and nulls are unchanged."""

    def between(characters: Column, spans: Column) -> Column:
        starts = array_prepend(spans["end"].cast("array<int>"), 0)
        ends = array_append(spans["start"].cast("array<int>"), size(characters))
        return zip_with(
            starts, ends, lambda a, b: array_join(F.slice(characters, a + 1, b - a), "")
        )

    text = col("row.text")
    kept = let(
        split(text, ""),
        lambda characters: let(
            merge_spans(col("spans")), lambda s: between(characters, s)
        ),
    )
    redacted = when(size("spans") > 0, array_join(kept, placeholder)).otherwise(text)
    rows = _with_spans(documents, rules, index).select(
        col("row").withField("text", redacted).alias("row")
    )
    return rows.select("row.*")


def _with_spans(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Each ``row`` as a struct, beside its ``spans``."""
    doc_id = col("row.doc_id")
    text = col("row.text")
    rows = documents.select(struct(*all_columns(documents)).alias("row"))
    queries = {
        f"rule_{n}": query
        for n, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    if queries:
        if index is None:
            index = build_index(
                documents, set().union(*map(query_trigrams, queries.values()))
            )
        candidates = lookup_side(search_index(index, queries))
        rows = rows.join(candidates, doc_block_id(doc_id) == col("block"), "left")

    def verified(number: int, rule: SecretRule) -> Column:
        found = text.rlike(rule.pattern)
        if (name := f"rule_{number}") in queries:
            is_candidate = doc_id.isNull() | (
                coalesce(name, lit(0)).bitwiseAND(doc_bitmask(doc_id)) != 0
            )
            found = is_candidate & found
        return when(found, _find_rule_spans(text, number, rule))

    by_rule = array_compact(
        array(*(verified(number, rule) for number, rule in enumerate(rules)))
    )
    kinds = array(*(lit(rule.kind) for rule in rules))
    spans = transform(
        sort_array(flatten(by_rule)),
        lambda s: struct(
            get(kinds, s["rule"]).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
        ),
    )
    return rows.select("row", evaluate_once(spans).alias("spans"))


def _find_rule_spans(text: Column, number: int, rule: SecretRule) -> Column:
    """``(start, rule, end)`` of a rule's secrets. A match ends at the summed lengths of the gaps and matches so far."""
    matches, secrets = (
        regexp_extract_all(text, lit(rule.pattern), group) for group in (0, 1)
    )
    steps = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def span_length(match: Column, secret: Column) -> Column:
        return when(
            F.length(secret) >= rule.min_length,
            F.length(match if rule.includes_lead else secret),
        )

    def span(end: Column, length: Column) -> Column:
        start = end - length
        return struct(
            start.cast("long").alias("start"),
            lit(number).alias("rule"),
            end.cast("long").alias("end"),
        )

    # There is one gap more than there are matches; its span is null, and goes with the short ones.
    spans = zip_with(
        prefix_scan(steps, add), zip_with(matches, secrets, span_length), span
    )
    return F.filter(spans, lambda s: s["start"].isNotNull())
