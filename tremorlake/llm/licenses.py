"""License detection by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences. License-related sentences are normalised and mapped to IDs if they fully match a
known pattern; other sentences become placeholders. Ordered rules then rewrite the ID sequence into licenses, so a
negated notice or an inserted clause yields no match instead of a false positive. The scan uses only row-level
expressions and needs no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    array_sort,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    str_to_map,
    substring_index,
    transform,
    trim,
    when,
)

from tremorlake.functions.binding import evaluate_once, let
from tremorlake.llm import license_catalog as catalog
from tremorlake.llm.license_catalog import (
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    UNKNOWN_LICENSE,
    LicenseRule,
)

_PROSE_ID = "Prose"
_SPDX_TAG = "SPDX-License-Identifier:"
_COMMENT_MARKERS = r"[^\p{L}\p{N}\n]{0,8}"
# SPDX tags, copyright lines and titles end at the newline. These lines, and license notices, can also follow a line
# that has no closing punctuation.
_WHOLE_LINE = rf"(?m)^{_COMMENT_MARKERS}(?:(?:{_SPDX_TAG}|Copyright |©|Licen[cs]e:).*|(?:The )?[A-Z]\S+ Licen[cs]e$)"
_SENTENCE_END = (
    r"\s(?:(?<=[.!?]\s)(?<!\b[vV]\.\s)(?<!\bver\.\s)"
    rf"|(?<=\n){_COMMENT_MARKERS}(?:\n|(?=Licen[cs]ed |Released |This (?:work|file|program) |All [rR]ights ))"
    r"|(?<=(?:conditions|met|that):\s))"
)
_LEGAL_TERM_PATTERN = "licens|copyright"


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Detect the licenses in each document.

    Returns one row per input row, with ``doc_id`` and these columns:

    - ``sentence_ids``: the license sentences in text order. Each is a key of ``sentence_patterns``, the license named
      by a notice, or ``Unknown`` for any other sentence that matches ``keywords`` and mentions a license or copyright.
      An SPDX expression contributes all its licenses, whether joined by AND or OR, with ``NOASSERTION`` for any that
      has no rule.
    - ``licenses``: the distinct matched licenses in rule order, so the strictest comes first.
    - ``license``: the first element of ``licenses``.
    - ``category``: the category of ``license``. If no rule matches, this is ``unrecognised`` when the text has license
      sentences and ``none`` otherwise, including for null or empty text.

    Every row is scanned in full and independently, including duplicates and rows with a null ID. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    licenses = [rule.license for rule in rules]

    def to_sentence_ids(sentence: Column) -> Column:
        classified_ids = let(
            normalise(sentence),
            lambda normalised: array(
                _classify_sentence(normalised, sentence_patterns, licenses)
            ),
        )
        candidate_ids = when(
            sentence.contains(_SPDX_TAG), _parse_spdx_licenses(sentence, licenses)
        ).otherwise(classified_ids)
        prose_ids = array_repeat(
            lit(_PROSE_ID), sentence.rlike(r"\p{L}{2}").cast("int")
        )
        return when(
            sentence.rlike(f"(?i){'|'.join(keywords)}"), candidate_ids
        ).otherwise(prose_ids)

    text = regexp_replace(
        coalesce(col("text").cast("string"), lit("")), _WHOLE_LINE, "\n\n$0\n\n"
    )
    all_ids = flatten(transform(split(text, _SENTENCE_END), to_sentence_ids))
    classified_df = documents.select("doc_id", evaluate_once(all_ids).alias("sequence"))

    # Each rule replaces its matches with its own index, so later rules can't match the same sentences again.
    sequence = regexp_replace(
        concat(lit(" "), array_join("sequence", " "), lit(" ")),
        f"( {_PROSE_ID})++",
        "$1",
    )
    rewritten = reduce(
        lambda acc, indexed_rule: regexp_replace(
            acc, rf" (?:{indexed_rule[1].pattern})(?= )", f" <{indexed_rule[0]}>"
        ),
        enumerate(rules),
        sequence,
    )
    sentence_ids = array_remove("sequence", _PROSE_ID)
    rewritten = when(size(sentence_ids) > 0, rewritten).otherwise("")
    rule_indices = array_sort(
        regexp_extract_all(rewritten, lit(r"<(\d+)>")).cast("array<int>")
    )
    matched_df = classified_df.select(
        "doc_id",
        sentence_ids.alias("sentence_ids"),
        evaluate_once(rule_indices).alias("rules"),
    )

    names = lit(licenses)
    categories = lit([rule.category for rule in rules])
    fallback_category = when(size("sentence_ids") > 0, "unrecognised").otherwise("none")
    return matched_df.select(
        "doc_id",
        "sentence_ids",
        array_distinct(
            transform("rules", lambda rule_index: get(names, rule_index))
        ).alias("licenses"),
        get(names, get("rules", 0)).alias("license"),
        coalesce(get(categories, get("rules", 0)), fallback_category).alias("category"),
    )


def normalise(sentence: Column) -> Column:
    """Lowercase a sentence, collapse punctuation and comment markers to single spaces, and standardise spelling."""
    cleaned = trim(
        regexp_replace(
            lower(replace(sentence, lit("©"), lit(" copyright "))), "[^a-z0-9]+", " "
        )
    )
    return reduce(
        lambda text, replacement: regexp_replace(text, *replacement),
        catalog.SPELLING_REPLACEMENTS.items(),
        cleaned,
    )


def normalise_license_name(name: str) -> str:
    """Convert a license name or ID to a lowercase lookup key without punctuation, spaces or stopwords."""
    return re.sub(
        catalog.NAME_STOPWORDS_PATTERN, "", re.sub("[^a-z0-9]+", " ", name.lower())
    )


def _classify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str], licenses: Sequence[str]
) -> Column:
    name = regexp_replace(
        regexp_extract(sentence, rf"\A(?:{catalog.NOTICE_PATTERN})\z", 1),
        catalog.NAME_STOPWORDS_PATTERN,
        "",
    )
    licenses_by_name = {
        normalise_license_name(alias): license_id
        for alias, license_id in [
            *zip(licenses, licenses),
            *catalog.LICENSE_ALIASES.items(),
        ]
    }
    pattern_matches = [
        when(sentence.rlike(rf"\A(?:{pattern})\z"), sentence_id)
        for sentence_id, pattern in sentence_patterns.items()
    ]
    return coalesce(
        _map_lookup(name, licenses_by_name),
        *pattern_matches,
        when(sentence.rlike(_LEGAL_TERM_PATTERN), UNKNOWN),
        lit(_PROSE_ID),
    )


def _parse_spdx_licenses(line: Column, licenses: Sequence[str]) -> Column:
    """Extract the license IDs from an SPDX expression, ignoring WITH exceptions since they only relax a license."""
    expression = regexp_replace(
        lower(substring_index(line, _SPDX_TAG, -1)), r"\swith\s+[\w.-]+", ""
    )
    operands = regexp_extract_all(
        expression, lit(r"(?<![\w.+-])(?!(?:and|or)\b)\w[\w.+-]*(?<!\.)"), 0
    )
    # Legacy SPDX IDs omit "-only" and use "+" instead of "-or-later".
    legacy_ids = {
        license_id.lower().removesuffix("-only").replace("-or-later", "+"): license_id
        for license_id in licenses
    }
    spdx_lookup = legacy_ids | {
        license_id.lower(): license_id for license_id in licenses
    }
    return transform(
        operands,
        lambda operand: coalesce(
            _map_lookup(operand, spdx_lookup), lit(UNKNOWN_LICENSE)
        ),
    )


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    return str_to_map(
        lit(",".join(f"{name}:{value}" for name, value in mapping.items()))
    )[key]
