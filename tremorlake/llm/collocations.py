"""Mine frequent phrases with SETM (Houtsma and Swami, 1995) and rank them as collocations.

The occurrences of all phrases of a given length form a relation, sorted by segment and position. Each iteration extends
the phrases by one word and materializes its relation, so the next iteration reads from files:

1. Merge-join the previous length's frequent occurrences with those at the adjacent position in the same segment.
2. Group the joined occurrences by phrase and count them across the corpus.
3. Semi-join the occurrences with the frequent groups.

Relations are stored in blocks of whole documents, so the merge-join needs no shuffle. Counts are pre-aggregated per
block, so even the most frequent word sends only one row per block to its task. No vocabulary or phrase list has to fit
on a single machine, and phrases are compared by unique IDs rather than by hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    collect_list,
    concat_ws,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tremorlake.llm.words import (
    ngram_hashes,
    hash_strings,
    lengths_to_offsets,
    split_batches_by_size,
    split_words,
)
from tremorlake.operators.keyed import (
    join_skewed_lookup,
    top_n_per_key,
    union_all,
    with_salt,
)
from tremorlake.scratch import materialize, materialize_with_metrics

MIN_COUNT = 10
MAX_WORDS = 3
SUBSUMPTION_PERCENT = 50
PHRASES_PER_LANGUAGE = 2_000
UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 8 << 20

_SEGMENT_DELIMITERS = b".,;:!?\x0a\x0b\x0c\x0d"
_WORD_BYTES = rb"[^\x20\x09" + _SEGMENT_DELIMITERS + rb"]"
_GROUPS_PER_TASK = 1_000_000
_MERGE_FAN_IN = 8
_SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class Collocations:
    """Mining results: scored ``phrases`` and per-language word counts (``n_words``) in ``languages``."""

    phrases: DataFrame
    languages: DataFrame

    def top(self, per_language: int = PHRASES_PER_LANGUAGE) -> DataFrame:
        """Return each language's top phrases with a ``rank``: by descending score and count, then UTF-8 order.

        The top N are selected per salt bucket and merged in stages, so no single task receives an entire language.
        """
        order_cols = [desc("score"), desc("count"), "phrase"]
        top_df = with_salt(self.phrases, "phrase")
        n_buckets = int(top_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        while n_buckets > 1:
            top_df = top_n_per_key(top_df, ["lang", "share"], order_cols, per_language)
            n_buckets = n_buckets // _MERGE_FAN_IN
            top_df = top_df.withColumn("share", F.col("share") % max(n_buckets, 1))
        return top_n_per_key(
            top_df.drop("share"), ["lang"], order_cols, per_language
        ).join(self.languages, "lang")


def mine_collocations(
    documents_df: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> Collocations:
    """Find and score every ``phrase`` of 2 to ``max_words`` words occurring at least ``min_count`` times per ``lang``.

    ASCII letters are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, then into words on spaces
    and tabs. ``count`` is the number of occurrences within segments, including overlaps. Splitting a phrase in two
    gives parts with frequencies ``left_count`` and ``right_count``, and an exact ``score`` of
    ``floor(10^6 * count^2 / (left_count * right_count))``. The lowest-scoring split is used, with ties going to the
    first. A phrase is dropped if a longer frequent phrase contains it and has at least ``subsumption_percent`` percent
    of its count.

    A null language defaults to ``und``, and a null text is treated as empty. Texts are never truncated, and rows are
    not deduplicated. Only ``lang`` and ``text`` are read, so other columns can have any name or be null. Empty input
    produces no phrases. ``block_bytes`` affects how the work is divided, not the result.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    relation = _materialize_blocks(_word_occurrences(documents_df, block_bytes))
    word_counts_df = (
        relation.blocks.select(inline("languages"))
        .groupBy("lang")
        .agg(F.sum("n_words").alias("n_words"))
    )
    frequent_df = _frequent_groups(relation, min_count)
    phrases_by_length = [_decode_words(frequent_df)]
    while len(phrases_by_length) < max_words:
        relation = _materialize_blocks(_extend_occurrences(relation, frequent_df))
        frequent_df = _frequent_groups(relation, min_count)
        phrases_by_length.append(_decode_phrases(frequent_df, phrases_by_length[-1]))

    pruned_dfs = [
        _drop_subsumed_phrases(phrases_df, longer_df, subsumption_percent)
        for phrases_df, longer_df in pairwise(phrases_by_length[1:])
    ]
    scored_df = union_all([*pruned_dfs, phrases_by_length[-1]]).withColumn(
        "cut", array_min(transform("heads", _score_split))
    )
    return Collocations(
        scored_df.select("lang", "phrase", "count", "cut.*").drop("cut"), word_counts_df
    )


@dataclass(frozen=True)
class _Occurrences:
    """Phrase occurrences in one block: ascending start positions (``places``) and block-local IDs (``groups``).

    Positions also encode segment boundaries: they increase across the whole block and skip one value between segments.
    """

    places: np.ndarray
    groups: np.ndarray

    def pack(self) -> bytes:
        """Serialize with delta encoding, byte shuffling and zstd, which is far more compact than storing rows."""
        columns = np.concatenate([np.diff(self.places, prepend=0), self.groups]).astype(
            "<u4"
        )
        byte_planes = columns.view(np.uint8).reshape(-1, 4).T.tobytes()
        return len(byte_planes).to_bytes(8) + pa.compress(
            byte_planes, "zstd", asbytes=True
        )

    @classmethod
    def unpack(cls, packed: bytes) -> Self:
        byte_planes = np.frombuffer(
            pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), np.uint8
        )
        deltas, groups = byte_planes.reshape(4, -1).T.copy().view("<u4").reshape(2, -1)
        return cls(np.cumsum(deltas, dtype=np.int64), groups)


@dataclass(frozen=True)
class _BlockRelation:
    """Materialized blocks, each with packed ``occurrences`` and per-group ``left``, ``right`` and ``count`` arrays.

    For a single word, ``left`` is the language and ``right`` is the word. For a longer phrase, they are the IDs of its
    prefix (without the last word) and its suffix (without the first word).
    """

    blocks: DataFrame
    n_tasks: int


def _materialize_blocks(blocks_df: DataFrame) -> _BlockRelation:
    indexed_df = blocks_df.withColumn("block", monotonically_increasing_id())
    # Write one row per file, since Spark reads thousands of rows per batch and each block is several megabytes.
    materialized_df, metrics = materialize_with_metrics(
        indexed_df, {"groups": F.sum(size("count"))}, rows_per_file=1
    )
    parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
    return _BlockRelation(
        materialized_df,
        max(math.ceil((metrics["groups"] or 0) / _GROUPS_PER_TASK), parallelism),
    )


def _build_block(
    positions: np.ndarray,
    left_codes: np.ndarray,
    right_codes: np.ndarray,
    left_values: pa.Array,
    right_values: pa.Array,
) -> dict[str, pa.Array]:
    """Build a block's single-row columns. Each occurrence's codes index into ``left_values`` and ``right_values``."""
    pairs = pa.array(
        left_codes.astype(np.int64) << 32 | right_codes
    ).dictionary_encode()
    groups = pairs.indices.to_numpy()
    pair_codes = pairs.dictionary.to_numpy()
    counts = pa.array(np.bincount(groups), pa.int32())
    columns = {
        "left": left_values.take(pair_codes >> 32),
        "right": right_values.take(pair_codes & 0xFFFFFFFF),
        "count": counts,
    }
    packed = pa.array([_Occurrences(positions, groups).pack()])
    # Release the memory Arrow retains from its hash tables, since the worker process outlives this job.
    pa.default_memory_pool().release_unused()
    return {
        "occurrences": packed,
        **{name: _to_single_list_array(values) for name, values in columns.items()},
    }


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _word_occurrences(documents_df: DataFrame, block_bytes: int) -> DataFrame:
    def build_word_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from filter(
            None, map(_build_word_block, split_batches_by_size(batches, block_bytes))
        )

    lang = coalesce(F.col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    schema = (
        "occurrences binary, left array<string>, right array<string>, count array<int>, "
        "languages array<struct<lang: string, n_words: long>>"
    )
    return documents_df.select(lang, F.col("text").cast("string")).mapInArrow(
        build_word_blocks, schema
    )


def _build_word_block(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    segments, row_indices = _split_segments(batch["text"])
    words = split_words(segments, _WORD_BYTES)
    langs = batch["lang"].dictionary_encode()
    if not len(words.codes):
        return None
    positions = np.arange(len(words.codes)) + np.repeat(
        np.arange(len(segments)), words.counts
    )
    lang_codes = np.repeat(langs.indices.to_numpy()[row_indices], words.counts)
    block = _build_block(
        positions,
        lang_codes,
        words.codes,
        langs.dictionary,
        words.vocabulary.cast(pa.string()),
    )
    word_counts = np.bincount(lang_codes, minlength=len(langs.dictionary))
    languages = pa.StructArray.from_arrays(
        [langs.dictionary, word_counts], ["lang", "n_words"]
    )
    return pa.record_batch({**block, "languages": _to_single_list_array(languages)})


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments, keeping trailing delimiters, and return them with their source row indices."""
    terminated_texts = pc.binary_join_element_wise(texts.fill_null(""), "", ".")
    text_offsets = lengths_to_offsets(pc.binary_length(terminated_texts).to_numpy())
    data = terminated_texts.buffers()[2].slice(0, text_offsets[-1])
    is_delimiter = data.to_pybytes().translate(
        bytes(byte in _SEGMENT_DELIMITERS for byte in range(256))
    )
    ends = np.flatnonzero(np.frombuffer(is_delimiter, bool))
    segments = pa.LargeStringArray.from_buffers(
        len(ends), pa.py_buffer(np.append(0, ends + 1)), data
    )
    return segments, np.searchsorted(text_offsets, ends, "right") - 1


def _frequent_groups(relation: _BlockRelation, min_count: int) -> DataFrame:
    """Return each ``(block, group)`` whose phrase is frequent, along with the phrase's global ID (``number``).

    Only one row per phrase has ``left``, ``right`` and the corpus-wide ``count`` populated. Groups are shuffled as one
    row of arrays per block and task, which takes less than half the space of one row per group.
    """
    n_tasks = relation.n_tasks
    array_type = relation.blocks.schema["left"].dataType.simpleString()

    def partition_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            columns = {name: block[name].values for name in ("left", "right", "count")}
            task_ids = (
                _hash_phrases(columns["left"], columns["right"]) % n_tasks
            ).astype(np.min_scalar_type(n_tasks))
            sort_indices = np.argsort(task_ids, kind="stable").astype(np.int32)
            starts = np.flatnonzero(np.diff(task_ids[sort_indices], prepend=-1))
            offsets = np.append(starts, len(sort_indices)).astype(np.int32)
            sorted_columns = {
                "group": sort_indices,
                **{name: values.take(sort_indices) for name, values in columns.items()},
            }
            list_columns = {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in sorted_columns.items()
            }
            key_columns = {
                "task": task_ids[sort_indices[starts]].astype(np.int32),
                "block": pa.repeat(block["block"], len(starts)),
            }
            yield pa.record_batch(key_columns | list_columns)

    schema = f"task int, block long, group array<int>, left {array_type}, right {array_type}, count array<int>"
    bucketed_df = relation.blocks.select("block", "left", "right", "count").mapInArrow(
        partition_groups, schema
    )
    exploded_df = bucketed_df.repartitionById(n_tasks, "task").select(
        "*", posexplode("group").alias("index", "own")
    )
    element_cols = [
        F.col(name)[F.col("index")].alias(name) for name in ("left", "right", "count")
    ]
    row_id = monotonically_increasing_id().alias("row")
    groups_df = exploded_df.select(
        "task", "block", F.col("own").alias("group"), *element_cols, row_id
    )

    # The hash is only a sort optimization: it lets most comparisons resolve on the first key.
    phrase_window = Window.partitionBy(
        xxhash64("left", "right"), "left", "right", "task"
    )
    counted_df = groups_df.withColumns(
        {
            "count": F.sum("count").over(phrase_window),
            "number": F.min("row").over(phrase_window),
        }
    )
    first_row_cols = [
        when(F.col("row") == F.col("number"), F.col(name)).alias(name)
        for name in ("left", "right", "count")
    ]
    return materialize(
        counted_df.filter(F.col("count") >= min_count).select(
            "block", "group", "number", *first_row_cols
        )
    )


def _hash_phrases(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Hash each phrase consistently across blocks."""
    if pa.types.is_string(right.type):
        return hash_strings(right)
    pairs = np.column_stack(
        [left.to_numpy(), right.to_numpy(), np.zeros(len(left), np.int64)]
    )
    return ngram_hashes(pairs.ravel().view(np.uint64), 3)[::3]


def _extend_occurrences(relation: _BlockRelation, frequent_df: DataFrame) -> DataFrame:
    """Semi-join each block with its frequent groups, then self-join on adjacent positions to extend by one word."""

    def extend_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from filter(None, map(_extend_block, _iter_rows(batches)))

    list_aggs = [collect_list(name).alias(name) for name in ("group", "number")]
    frequent_by_block_df = (
        frequent_df.groupBy("block").agg(*list_aggs).hint("shuffle_hash")
    )
    blocks_df = relation.blocks.select("block", "occurrences").join(
        frequent_by_block_df, "block"
    )
    return blocks_df.mapInArrow(
        extend_blocks,
        "occurrences binary, left array<long>, right array<long>, count array<int>",
    )


def _extend_block(block: pa.StructScalar) -> pa.RecordBatch | None:
    occurrences = _Occurrences.unpack(block["occurrences"].as_py())
    phrase_ids = block["number"].values
    group_to_code = np.full(occurrences.groups.max() + 1, -1, np.int32)
    group_to_code[block["group"].values.to_numpy()] = np.arange(len(phrase_ids))
    codes = group_to_code[occurrences.groups]
    positions = occurrences.places[codes >= 0]
    codes = codes[codes >= 0]

    # This is a self-join on a sorted relation, so each row can only match the next row.
    left_indices = np.flatnonzero(np.diff(positions) == 1)
    if not len(left_indices):
        return None
    return pa.record_batch(
        _build_block(
            positions[left_indices],
            codes[left_indices],
            codes[left_indices + 1],
            phrase_ids,
            phrase_ids,
        )
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _decode_words(frequent_df: DataFrame) -> DataFrame:
    words_df = frequent_df.dropna(subset="count").withColumnsRenamed(
        {"left": "lang", "right": "phrase"}
    )
    return words_df.withColumns(
        dict.fromkeys(["heads", "tails"], array().cast("array<long>"))
    )


def _decode_phrases(frequent_df: DataFrame, shorter_df: DataFrame) -> DataFrame:
    """Add each frequent phrase's text and its prefix (``heads``) and suffix (``tails``) counts at every split point."""
    phrase_id = F.col("number")
    count = F.col("count")
    last_word = substring_index("phrase", " ", -1).alias("last_word")
    prefix_df = shorter_df.select(
        phrase_id.alias("left"),
        "lang",
        "phrase",
        array_append("heads", count).alias("heads"),
    )
    suffix_df = shorter_df.select(
        phrase_id.alias("right"),
        last_word,
        array_prepend("tails", count).alias("tails"),
    )
    phrases_df = frequent_df.dropna(subset="count").select(
        "number", "left", "right", "count"
    )
    joined_df = join_skewed_lookup(
        join_skewed_lookup(phrases_df, prefix_df, "left", "number"),
        suffix_df,
        "right",
        "number",
    )
    return materialize(
        joined_df.withColumn("phrase", concat_ws(" ", "phrase", "last_word")).drop(
            "last_word"
        )
    )


def _drop_subsumed_phrases(
    phrases_df: DataFrame, longer_df: DataFrame, subsumption_percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``subsumption_percent`` percent of their count.

    A phrase is never more frequent than its subphrases, so only phrases that are one word longer need to be checked.
    """
    subphrases_df = longer_df.select(
        explode(array("left", "right")).alias("number"), "count"
    )
    max_counts_df = (
        subphrases_df.groupBy("number")
        .agg(F.max("count").alias("longer_count"))
        .hint("shuffle_hash")
    )
    is_subsumed = (
        100 * F.col("longer_count") >= subsumption_percent * F.col("count")
    ).eqNullSafe(True)
    return (
        phrases_df.join(max_counts_df, "number", "left")
        .filter(~is_subsumed)
        .drop("longer_count")
    )


def _score_split(left_count: Column, cut: Column) -> Column:
    right_count = F.col("tails")[cut]
    count, left, right = (
        col.cast("decimal(19, 0)") for col in (F.col("count"), left_count, right_count)
    )
    score = call_function("div", count * count * _SCORE_SCALE, left * right)
    fields = {
        "score": score,
        "cut": cut,
        "left_count": left_count,
        "right_count": right_count,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])
