"""A trigram inverted index and the translation of regexes into Boolean trigram queries (based on Cox, 2012).

Trigrams are extracted from lowercased text. Posting lists are stored as bitmaps over blocks of 64 document ids, so a
single bitwise AND or OR computes the intersection or union for a whole block.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftright,
    when,
)

from tremorlake.functions.binding import evaluate_once

# A conjunction of clauses. A clause matches if the text contains all trigrams of at least one of its strings.
Query = list[frozenset[str]]

_MAX_ALTERNATIVES = 16


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that every match of ``pattern`` must satisfy. An empty query matches all documents.

    The pattern must be valid in both Python and Java. Unsupported regex constructs are assumed to match anything.
    """
    return _extract_clauses(_parser.parse(pattern))


def query_trigrams(query: Query) -> set[str]:
    return {
        trigram
        for clause in query
        for literal in clause
        for trigram in _trigrams(literal)
    }


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build a ``(trigram, block, bits)`` index where bit ``doc_id mod 64`` is set if the document has the trigram.

    By default all trigrams are indexed, which supports any later query. If ``trigrams`` is given, only those posting
    lists are built. Rows with a null id or text are skipped, and rows with the same id share a bit.
    """
    lowered = documents.dropna(subset=["doc_id", "text"]).select(
        "doc_id", evaluate_once(lower("text")).alias("text")
    )
    if trigrams is None:
        doc_trigrams = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...))")))
    else:
        matches = [
            when(col("text").contains(trigram), trigram) for trigram in sorted(trigrams)
        ]
        doc_trigrams = array_compact(array(*matches).cast("array<string>"))
    postings = lowered.select(
        explode(doc_trigrams).alias("trigram"),
        doc_block_id().alias("block"),
        doc_bitmask().alias("bit"),
    )
    return postings.groupBy("trigram", "block").agg(bit_or("bit").alias("bits"))


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the blocks that contain candidates, with a bitmap column of matching documents named after each query."""
    trigrams = sorted(set().union(*map(query_trigrams, queries.values())))
    bitmaps = {
        trigram: bit_or(when(col("trigram") == trigram, col("bits")).otherwise(0))
        for trigram in trigrams
    }

    def match_query(query: Query) -> Column:
        def match_literal(literal: str) -> Column:
            return reduce(
                Column.bitwiseAND, (bitmaps[trigram] for trigram in _trigrams(literal))
            )

        return reduce(
            Column.bitwiseAND,
            (
                reduce(Column.bitwiseOR, map(match_literal, sorted(clause)))
                for clause in query
            ),
        )

    blocks = index.filter(col("trigram").isin(trigrams)).groupBy("block")
    candidates = blocks.agg(
        *(match_query(query).alias(name) for name, query in queries.items())
    )
    return candidates.filter(reduce(Column.bitwiseOR, map(col, queries)) != 0)


def doc_block_id(doc_id: Column | str = "doc_id") -> Column:
    return shiftright(
        col(doc_id).cast("long") if isinstance(doc_id, str) else doc_id.cast("long"), 6
    )


def doc_bitmask(doc_id: Column | str = "doc_id") -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(doc_id, lit(64)).cast("int")
    )


def _trigrams(text: str) -> list[str]:
    return [text[start : start + 3] for start in range(len(text) - 2)]


def _extract_clauses(nodes: Sequence) -> Query:
    """Build clauses by concatenating adjacent regex nodes with few literal expansions. Any other node ends a clause."""
    clauses, literals = [], {""}
    for opcode, args in nodes:
        expansions = _expand_literals([(opcode, args)])
        if expansions and len(literals) * len(expansions) <= _MAX_ALTERNATIVES:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
        else:
            clauses += [
                frozenset(literals),
                *([] if expansions else _inner_clauses(opcode, args)),
            ]
            literals = expansions or {""}
    return [
        clause
        for clause in [*clauses, frozenset(literals)]
        if min(map(len, clause)) >= 3
    ]


def _inner_clauses(opcode: object, args: Sequence) -> Query:
    if opcode is _parser.SUBPATTERN:
        return _extract_clauses(args[-1])
    if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT) and args[0] > 0:
        return _extract_clauses(args[-1])
    if opcode is _parser.BRANCH and all(
        branches := [_extract_clauses(branch) for branch in args[1]]
    ):
        return [
            frozenset().union(
                *(
                    max(branch, key=lambda clause: min(map(len, clause)))
                    for branch in branches
                )
            )
        ]
    return []


def _expand_literals(nodes: Sequence) -> set[str] | None:
    """Return all lowercased ASCII strings the nodes match, or None if there are too many or a node is unsupported."""
    literals = {""}
    for opcode, args in nodes:
        if opcode is _parser.LITERAL and args < 128:
            choices = [{chr(args).lower()}]
        elif opcode is _parser.IN:
            choices = [_expand_literals([member]) for member in args]
        elif opcode is _parser.BRANCH:
            choices = [_expand_literals(branch) for branch in args[1]]
        elif opcode is _parser.SUBPATTERN:
            choices = [_expand_literals(args[-1])]
        elif opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT) and args[1] <= 5:
            choices = [
                _expand_literals(list(args[-1]) * n_repeats)
                for n_repeats in range(args[0], args[1] + 1)
            ]
        elif opcode in (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT):
            choices = [{""}]
        else:
            return None
        if None in choices:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for choice in choices
            for suffix in choice
        }
        if len(literals) > _MAX_ALTERNATIVES:
            return None
    return literals
