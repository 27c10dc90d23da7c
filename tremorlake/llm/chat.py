"""Format conversations as training windows that fit a token budget.

Window boundaries are computed from prefix sums of token counts and always fall between turns. Each subsequent window
starts with the system turn and a few turns of history. These repeated turns are context only: the loss mask covers each
assistant message exactly once.

Long conversations are split across tasks without changing the resulting windows. Turns are ranked and partitioned into
sections. For each candidate start of a section's first window, a task computes the token capacity remaining in the
section's last window. A sequential pass over these small summaries resolves the actual window starts, and the section
boundaries are then realigned to them.
"""

import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.shared import CachedBroadcast
from tremorlake.llm.tokens import ENCODE_BATCH_BYTES, Encoder, broadcast_encoder
from tremorlake.llm.words import split_batches_by_size
from tremorlake.operators.keyed import (
    join_null_safe,
    semi_join_null_safe,
    anti_join_null_safe,
)
from tremorlake.operators.running import (
    assign_balanced_blocks,
    running_sum,
    with_running_aggregates,
)
from tremorlake.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_SECTION = 8_192

_CONTROL_TOKENS = 2
_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_SECTION_KEYS = ["conv_id", "section"]
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_repeated": pa.int32(),
        "n_tokens": pa.int64(),
    }
)
_INT64_LIST = pa.list_(pa.int64())
_SECTION_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "totals": _INT64_LIST,
        "rooms": _INT64_LIST,
    }
)
_WINDOW_START_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "section", "earlier_start", "start"], pa.int64())
)


@dataclass(frozen=True)
class TokenBudget:
    """Window limits: ``tokens`` in total, of which up to ``history_tokens`` may repeat the last ``history_turns``."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


class _Turn(NamedTuple):
    role: str
    body: str
    tokens: int
    is_new: bool


class _Context:
    """Tracks the system turn and recent history to repeat at the start of a window."""

    def __init__(self, budget: TokenBudget) -> None:
        self._budget = budget
        self._system = []
        self._recent = deque(maxlen=budget.history_turns)

    def add(self, turn: _Turn) -> None:
        (
            self._system if turn.role == "system" and not self._system else self._recent
        ).append(turn)

    def before(self, turn: _Turn) -> list[_Turn]:
        history_budget = min(
            self._budget.history_tokens,
            self._budget.tokens - _count_tokens([turn, *self._system]),
        )
        n_history = sum(
            total <= history_budget
            for total in accumulate(t.tokens for t in reversed(self._recent))
        )
        return [*self._system, *list(self._recent)[len(self._recent) - n_history :]]


def escape(text: str) -> str:
    r"""Escape control tokens by inserting an extra backslash into every ``<|``, ``<\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window back into its original ``(role, text)`` pairs."""
    return [
        (unquote(role), unescape(body))
        for role, body in _TURN_PATTERN.findall(window_text)
    ]


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str | None = None,
    budget: TokenBudget = TokenBudget(),
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A window's ``text`` contains ``<|im_start|>role\\ntext<|im_end|>\\n`` for each turn, and its first ``n_repeated``
    turns are repeated context. ``first_turn`` is the zero-based index of its first new turn. ``loss_spans`` holds the
    end-exclusive code point ranges of its new assistant messages. ``n_tokens`` counts each control string as one token.
    Turns are never truncated, so a window exceeds the budget only if its single new turn plus the system turn does.
    Only the conversation's first system turn is retained across windows.

    Turn numbers are used only for ordering and may have gaps. ``turns_per_section`` affects parallelism, not the
    result. A null role or text is treated as empty. Rows with duplicate turn numbers are all kept, ordered by role and
    text. Null turn numbers sort last, and rows with a null ``conv_id`` form a single conversation. Other columns are
    ignored, and empty input produces no windows.
    """
    encoder = broadcast_encoder(turns_df.sparkSession, tokenizer_path)
    turn_col = coalesce(col("turn").cast("long"), lit(np.iinfo(np.int64).max)).alias(
        "turn"
    )
    string_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    normalized_df = turns_df.select(
        col("conv_id").cast("long"), turn_col, *string_cols, lit(True).alias("is_new")
    )

    sections_df = normalized_df.withColumn("section", lit(0).cast("long"))
    long_convs_df = materialize(
        normalized_df.groupBy("conv_id").count().where(col("count") > turns_per_section)
    )
    if not long_convs_df.isEmpty():
        aligned_df = _align_sections_to_windows(
            semi_join_null_safe(normalized_df, long_convs_df, ["conv_id"]),
            encoder,
            budget,
            turns_per_section,
        )
        sections_df = anti_join_null_safe(
            sections_df, long_convs_df, ["conv_id"]
        ).unionByName(aligned_df)

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (
            {"conv_id": conv_id, **window}
            for (conv_id, section), turns in _tokenize_sections(batches, encoder.value)
            for window in _build_windows(turns, section, budget)
        )
        return _to_record_batches(windows, _WINDOW_SCHEMA)

    return _partition_and_sort_sections(sections_df).mapInArrow(
        format_sections, from_arrow_schema(_WINDOW_SCHEMA)
    )


def _align_sections_to_windows(
    turns_df: DataFrame,
    encoder: CachedBroadcast[Encoder],
    budget: TokenBudget,
    turns_per_section: int,
) -> DataFrame:
    """Split turns into window-aligned sections and add their context. A section's ID is the rank of its first turn."""

    def summarize_sections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sections = _tokenize_sections(batches, encoder.value)
        summaries = (
            dict(zip(_SECTION_KEYS, key, strict=True))
            | _summarize_section(turns, budget)
            for key, turns in sections
        )
        return _to_record_batches(summaries, _SECTION_SUMMARY_SCHEMA)

    def resolve_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        return _to_record_batches(
            (
                start
                for _, summaries in conversations
                for start in _resolve_window_starts(summaries)
            ),
            _WINDOW_START_SCHEMA,
        )

    rank = col("turn")
    fixed_sections_df = materialize(
        _rank_turns(turns_df).withColumn("section", rank - rank % turns_per_section)
    )
    summaries_df = _partition_and_sort_sections(
        _add_context_turns(fixed_sections_df, budget)
    ).mapInArrow(summarize_sections, from_arrow_schema(_SECTION_SUMMARY_SCHEMA))
    sorted_summaries_df = summaries_df.repartition("conv_id").sortWithinPartitions(
        _SECTION_KEYS
    )
    starts_df = materialize(
        sorted_summaries_df.mapInArrow(
            resolve_starts, from_arrow_schema(_WINDOW_START_SCHEMA)
        )
    )
    aligned_section = when(rank < col("start"), col("earlier_start")).otherwise(
        col("start")
    )
    aligned_df = join_null_safe(fixed_sections_df, starts_df, _SECTION_KEYS).withColumn(
        "section", aligned_section
    )
    return _add_context_turns(aligned_df.select(*fixed_sections_df.columns), budget)


def _rank_turns(turns_df: DataFrame) -> DataFrame:
    """Renumber the turns of each conversation from 0 using a distributed sort and prefix sum."""
    keyed_df = turns_df.withColumns(
        {"key": struct("conv_id"), "origin": spark_partition_id()}
    )
    order_cols = ["turn", "role", "text"]
    blocks_df = assign_balanced_blocks(keyed_df, ["key"], [*order_cols, "origin"])
    ranked_df = with_running_aggregates(
        blocks_df, ["key"], order_cols, rank=running_sum(lit(1))
    )
    return ranked_df.withColumn("turn", col("rank")).select(*turns_df.columns)


def _add_context_turns(ranked_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Copy the preceding system turn and recent history into each section as context-only rows."""
    section = col("section")
    system_turn = col("system")
    system_turns_df = (
        ranked_df.where(col("role") == "system")
        .groupBy("conv_id")
        .agg(F.min("turn").alias("system"))
    )
    sections_df = join_null_safe(
        ranked_df.select(*_SECTION_KEYS).distinct(),
        system_turns_df,
        ["conv_id"],
        "left",
    )
    # Copy one extra history turn, since one of them may be the system turn.
    context_ranks = array_union(
        sequence(section - budget.history_turns - 1, section - 1), array(system_turn)
    )
    context_keys_df = sections_df.select(
        *_SECTION_KEYS, explode(context_ranks).alias("turn")
    ).where(col("turn") < section)
    context_df = join_null_safe(
        ranked_df.drop("section"), context_keys_df, ["conv_id", "turn"]
    )
    return ranked_df.unionByName(context_df.withColumn("is_new", lit(False)))


def _partition_and_sort_sections(sections_df: DataFrame) -> DataFrame:
    return sections_df.repartition(*_SECTION_KEYS).sortWithinPartitions(
        *_SECTION_KEYS, "turn", "role", "text"
    )


def _tokenize_sections(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[tuple, Iterator[_Turn]]]:
    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[tuple[tuple, _Turn]]:
        roles = [quote(role) for role in batch["role"].to_pylist()]
        bodies = [escape(text) for text in batch["text"].to_pylist()]
        _, offsets = encoder.encode(
            pa.array(
                [f"{role}\n{body}\n" for role, body in zip(roles, bodies, strict=True)]
            )
        )
        keys = zip(*(batch[name].to_pylist() for name in _SECTION_KEYS), strict=True)
        token_counts = (np.diff(offsets) + _CONTROL_TOKENS).tolist()
        return zip(
            keys,
            map(_Turn, roles, bodies, token_counts, batch["is_new"].to_pylist()),
            strict=True,
        )

    rows = (
        row
        for batch in split_batches_by_size(batches, ENCODE_BATCH_BYTES)
        for row in tokenize_batch(batch)
    )
    return (
        (key, map(itemgetter(1), section_rows))
        for key, section_rows in groupby(rows, itemgetter(0))
    )


def _summarize_section(turns: Iterable[_Turn], budget: TokenBudget) -> dict:
    """Summarize each turn that could start the section's first window.

    ``totals`` holds the cumulative token count through that turn, and ``rooms`` holds the capacity that would remain in
    the section's last window.
    """
    context = _Context(budget)
    prefix_sums = [0]
    limits = []
    for turn in turns:
        if turn.is_new:
            limits.append(
                prefix_sums[-1] + budget.tokens - _count_tokens(context.before(turn))
            )
            prefix_sums.append(prefix_sums[-1] + turn.tokens)
        context.add(turn)
    remaining_tokens = [0] * len(limits)
    for index, limit in reversed(list(enumerate(limits))):
        next_start = max(bisect_right(prefix_sums, limit) - 1, index + 1)
        remaining_tokens[index] = (
            remaining_tokens[next_start]
            if next_start < len(remaining_tokens)
            else limit - prefix_sums[-1]
        )
    n_candidates = bisect_right(prefix_sums, budget.tokens)
    return {
        "totals": prefix_sums[1 : n_candidates + 1],
        "rooms": remaining_tokens[:n_candidates],
    }


def _resolve_window_starts(summaries: Iterable[dict]) -> Iterator[dict]:
    """Yield each section's first window ``start`` and the previous one, which is reused if no window starts in it."""
    remaining_tokens = start = 0
    for summary in summaries:
        previous_start = start
        n_fitting_turns = bisect_right(summary["totals"], remaining_tokens)
        if n_fitting_turns < len(summary["rooms"]):
            start = summary["section"] + n_fitting_turns
            remaining_tokens = summary["rooms"][n_fitting_turns]
        else:
            remaining_tokens -= summary["totals"][-1]
        yield {**summary, "earlier_start": previous_start, "start": start}


def _build_windows(
    turns: Iterable[_Turn], first_turn: int, budget: TokenBudget
) -> Iterator[dict]:
    """Yield windows, buffering one at a time. The current window is full when ``total_tokens`` reaches ``limit``."""
    context = _Context(budget)
    context_turns = []
    new_turns = []
    total_tokens = 0
    limit = 0
    for turn in turns:
        if turn.is_new:
            if new_turns and total_tokens + turn.tokens > limit:
                yield _render_window(first_turn, context_turns, new_turns)
                first_turn = first_turn + len(new_turns)
                new_turns = []
            if not new_turns:
                context_turns = context.before(turn)
                limit = total_tokens + budget.tokens - _count_tokens(context_turns)
            new_turns.append(turn)
            total_tokens += turn.tokens
        context.add(turn)
    if new_turns:
        yield _render_window(first_turn, context_turns, new_turns)


def _render_window(
    first_turn: int, context_turns: list[_Turn], new_turns: list[_Turn]
) -> dict:
    parts, loss_spans, offset = [], [], 0
    for index, turn in enumerate([*context_turns, *new_turns]):
        header = f"{TURN_START}{turn.role}\n"
        if turn.role == "assistant" and index >= len(context_turns):
            loss_spans.append(
                {
                    "start": offset + len(header),
                    "end": offset + len(header) + len(turn.body),
                }
            )
        parts.append(f"{header}{turn.body}{TURN_END}\n")
        offset += len(parts[-1])
    counts = {
        "first_turn": first_turn,
        "n_repeated": len(context_turns),
        "n_tokens": _count_tokens([*context_turns, *new_turns]),
    }
    return {"text": "".join(parts), "loss_spans": loss_spans, **counts}


def _count_tokens(turns: Iterable[_Turn]) -> int:
    return sum(turn.tokens for turn in turns)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema) for chunk in batched(rows, 512)
    )
