"""Document quality filtering with short-circuit rule evaluation.

Rules are profiled on a sample to measure their cost and which documents they reject. They then run in descending order
of rejections per second, stopping at the first rule that rejects a document. The order affects only cost, not results.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull
from pyspark.sql.types import BooleanType

from tremorlake.llm.documents import select_id_and_text
from tremorlake.llm.words import split_batches_by_size

SAMPLE_SIZE = 2_000
REPEAT_WINDOW = 5
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = b"\x20\x09\x0a\x0b\x0c\x0d" + bytes(range(0x80, 0xC0))


class TextMetrics:
    """Lazily computed metrics for one UTF-8 text. Words are split on ASCII whitespace."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.data.translate(None, _SPACES_AND_CONTINUATIONS))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, _SYMBOLS))

    @cached_property
    def n_digits(self) -> int:
        return len(self.data) - len(self.data.translate(None, b"0123456789"))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated 5-gram, including its first occurrence."""
        ngrams = list(
            zip(*(self.words[shift:] for shift in range(REPEAT_WINDOW)), strict=False)
        )
        ngram_counts = Counter(ngrams)
        if len(ngram_counts) == len(ngrams):
            return 0
        n_covered = covered_end = 0
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                n_covered += start + REPEAT_WINDOW - max(start, covered_end)
                covered_end = start + REPEAT_WINDOW
        return n_covered


Rules = Mapping[str, Callable[[TextMetrics], bool]]

# Each predicate returns True to reject a text. All rules are language-agnostic.
RULES: Rules = {
    "too_few_words": lambda text: text.n_words < 10,
    "repeated_phrases": lambda text: 100 * text.n_repeat_words > 20 * text.n_words,
    "repeated_lines": lambda text: text.n_dup_lines > 1
    and 100 * text.n_dup_lines > 30 * len(text.lines),
    "mostly_symbols": lambda text: 100 * text.n_symbols > 15 * text.word_chars,
    "mostly_digits": lambda text: 100 * text.n_digits > 50 * text.word_chars,
    "word_fragments": lambda text: text.word_chars < 2 * text.n_words,
}


def evaluate_quality(
    documents: DataFrame,
    rules: Rules = RULES,
    measures: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the ``TextMetrics`` listed in ``measures``, ``rejected_by`` and ``kept`` for each document.

    ``rejected_by`` names the first rule in ``rules`` that rejects the text, regardless of execution order. Each row is
    evaluated independently on its full text, including duplicates and rows with a null id. Null text is treated as
    empty and rejected for too few words. Other columns are ignored, and empty input returns an empty result.
    """
    ordered_rules = {
        name: rules[name] for name in plan_rule_order(documents, rules, sample_size)
    }

    def get_reason(text: TextMetrics) -> str | None:
        return _first_rejection(text, ordered_rules) and _first_rejection(text, rules)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            rows = [
                (get_reason(text), *(getattr(text, name) for name in measures))
                for text in _iter_text_metrics(batch)
            ]
            reasons, *values = zip(*rows, strict=True)
            columns = [
                batch["doc_id"],
                *(pa.array(v, pa.int64()) for v in values),
                pa.array(reasons, pa.string()),
            ]
            yield pa.record_batch(columns, ["doc_id", *measures, "rejected_by"])

    schema = ", ".join(
        ["doc_id long", *(f"{name} long" for name in measures), "rejected_by string"]
    )
    return (
        select_id_and_text(documents)
        .mapInArrow(evaluate_batches, schema)
        .withColumn("kept", isnull("rejected_by"))
    )


def drop_low_quality(
    documents: DataFrame, rules: Rules = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the rows that pass every rule, unchanged and without a shuffle."""
    ordered_rules = {
        name: rules[name] for name in plan_rule_order(documents, rules, sample_size)
    }

    @arrow_udf(BooleanType())
    def passes_rules(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = (
                text
                for batch in split_batches_by_size([pa.record_batch({"text": column})])
                for text in _iter_text_metrics(batch)
            )
            yield pa.array(
                [_first_rejection(text, ordered_rules) is None for text in texts],
                pa.bool_(),
            )

    return documents.filter(passes_rules(col("text").cast("string")))


def plan_rule_order(
    documents: DataFrame, rules: Rules = RULES, sample_size: int = SAMPLE_SIZE
) -> list[str]:
    """Return rule names in execution order, based on profiling a uniform sample of about ``sample_size`` documents."""
    names = list(rules)

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            profiles = [
                [_time_rule(rules[name], TextMetrics(text.data)) for name in names]
                for text in _iter_text_metrics(batch)
            ]
            rejections = pa.array(
                [[rejected for rejected, _ in profile] for profile in profiles],
                pa.list_(pa.bool_()),
            )
            costs = pa.array(
                [[seconds for _, seconds in profile] for profile in profiles],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch({"rejections": rejections, "costs": costs})

    sample = select_id_and_text(documents).sample(
        min(1.0, sample_size / max(documents.count(), 1)), seed=0
    )
    profiles = sample.mapInArrow(
        profile_rules, "rejections array<boolean>, costs array<double>"
    ).collect()
    return [
        names[index]
        for index in order_by_rejections_per_cost(
            [tuple(profile) for profile in profiles], len(names)
        )
    ]


def order_by_rejections_per_cost(
    profiles: Sequence[tuple[Sequence[bool], Sequence[float]]], n_rules: int
) -> list[int]:
    """Greedily order rules by rejections per unit cost on the documents that passed all earlier rules.

    Each profile holds every rule's result and cost for one document. Rules that reject no additional documents come
    last, cheapest first.
    """
    order, remaining = [], list(range(n_rules))

    def score_rule(rule_index: int) -> tuple[float, float]:
        cost = sum(costs[rule_index] for _, costs in profiles) + 1e-9
        return sum(rejections[rule_index] for rejections, _ in profiles) / cost, -cost

    while remaining:
        best = max(remaining, key=score_rule)
        order.append(best)
        remaining.remove(best)
        profiles = [profile for profile in profiles if not profile[0][best]]
    return order


def _iter_text_metrics(batch: pa.RecordBatch) -> Iterator[TextMetrics]:
    return map(
        TextMetrics,
        batch["text"]
        .cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False),
    )


def _first_rejection(text: TextMetrics, rules: Rules) -> str | None:
    return next((name for name, rejects in rules.items() if rejects(text)), None)


def _time_rule(
    rule: Callable[[TextMetrics], bool], text: TextMetrics
) -> tuple[bool, float]:
    start_time = time.thread_time()
    return bool(rule(text)), time.thread_time() - start_time
