"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum of every ``w`` consecutive ``k``-gram hashes is selected as a fingerprint. Any ``w + k - 1`` consecutive
words shared by a document and a benchmark item contain one such window, and therefore a common fingerprint. Regardless
of benchmark size, documents are scanned once against a Bloom filter of its fingerprints. Each hit is expanded to the
windows that selected it, which are then joined with the benchmark's distinct windows: by a broadcast join if those are
small enough, otherwise by a shuffle join. Text is never shuffled, and the cost of a passage that repeats on both sides
is linear rather than quadratic in its length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tremorlake.functions.binding import let
from tremorlake.llm.arrays import merge_spans
from tremorlake.llm.documents import select_id_and_text, lookup_side
from tremorlake.llm.shared import CachedBroadcast
from tremorlake.llm.words import (
    LOWER_ALPHANUMERIC,
    ngram_hashes,
    lengths_to_offsets,
    segment_indices,
    split_batches_by_size,
    split_words,
)
from tremorlake.operators.keyed import join_skewed_lookup
from tremorlake.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BROADCAST_BYTES = 64 << 20
BLOOM_FILTER_BITS = 1 << 29

_BITS_PER_WINDOW = 64
_PROBE_SHIFTS = (0, 24)
_PAIRS_PER_BATCH = 1_000_000
_SCAN_SCHEMA = "doc_id long, text_hash long, n_words long"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find benchmark passages in each document and flag the contaminated ones.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` per row.

    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. A document word is a hit if it
    is part of a match with ``window_size`` consecutive words of an item, or with the whole of a shorter item. ``spans``
    are the maximal ranges of hit words, end exclusive; ``item_ids`` are the matched items, as sorted distinct strings.
    A document is contaminated if it has hits and they make up at least ``threshold_percent`` of its words.

    Windows of the benchmark (``item_id``, ``text``) are compared by 64-bit hash, and are broadcast if their size is at
    most ``broadcast_bytes``. Null and empty texts have no words on either side. Duplicate items count once, and items
    with a null id produce hits but are omitted from ``item_ids``. Every document row gets its own result, including
    duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows, and an empty benchmark
    produces no hits.
    """
    size_bytes = F.sum(zeroifnull(octet_length("item_id")) + 16)
    metric_exprs = {
        "spans": collect_set("span"),
        "windows": F.count("*"),
        "bytes": zeroifnull(size_bytes),
    }
    passages, metrics = materialize_with_metrics(
        _extract_benchmark_windows(benchmark, window_size), metric_exprs
    )
    bloom_filter = _BloomFilter.of(passages, metrics["spans"], metrics["windows"])
    texts = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    matches = (
        _broadcast_join if metrics["bytes"] <= broadcast_bytes else _shuffle_join
    )(texts, passages, bloom_filter)

    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    contaminated = let(
        n_hit,
        lambda count: (count > 0) & (100 * count >= threshold_percent * col("n_words")),
    )
    return matches.withColumns(
        {
            "item_ids": sort_array("item_ids"),
            "n_hit": n_hit,
            "contaminated": contaminated,
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop contaminated rows, keeping all columns. Each row is evaluated on its own text, even if its id is null."""
    contaminated = find_contamination(
        documents, benchmark, window_size, threshold_percent
    ).filter("contaminated")
    drop_keys = lookup_side(contaminated.select("doc_id", "text_hash").distinct())
    same_text = xxhash64(documents["text"].cast("string")) == drop_keys["text_hash"]
    return documents.join(
        drop_keys,
        documents["doc_id"].eqNullSafe(drop_keys["doc_id"]) & same_text,
        "left_anti",
    )


@dataclass(frozen=True)
class _HashedCorpus:
    """The concatenated word hashes of a batch of texts, with the offset of each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        return cls(words.hashes(), words.bounds)

    def windows(
        self, span: int, predicate: Callable[[np.ndarray], np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Return the ``span``-word windows whose fingerprint satisfies ``predicate``, along with their hashes.

        Windows that cross a text boundary are excluded.
        """
        ngram_size = (span + 1) // 2
        n_windows = max(len(self.hashes) - span + 1, 0)
        ngrams = ngram_hashes(self.hashes, ngram_size)
        min_hashes = ngrams[:n_windows].copy()
        for shift in range(1, span - ngram_size + 1):
            np.minimum(min_hashes, ngrams[shift : shift + n_windows], out=min_hashes)
        run_starts = np.flatnonzero(np.diff(min_hashes, prepend=~min_hashes[:1]))
        is_hit = predicate(min_hashes[run_starts])

        positions = segment_indices(
            run_starts[is_hit], np.diff(run_starts, append=n_windows)[is_hit]
        )
        rows = np.searchsorted(self.bounds, positions, "right") - 1
        in_bounds = positions + span <= self.bounds[rows + 1]
        positions = positions[in_bounds]
        rows = rows[in_bounds]
        hashes = ngram_hashes(self.hashes, span, positions).view(np.int64)
        starts = positions - self.bounds[rows]
        return {
            "row": rows,
            "start": starts,
            "end": starts + span,
            "window": hashes,
            "fingerprint": min_hashes[positions],
        }


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter of the benchmark's fingerprints, with the benchmark's distinct window lengths."""

    bits: np.ndarray
    spans: list[int]

    @classmethod
    def of(cls, passages: DataFrame, spans: list[int], n_windows: int) -> Self:
        """Build the filter with a distributed aggregation, capping its size at ``BLOOM_FILTER_BITS``."""
        n_bits = min(_BITS_PER_WINDOW << n_windows.bit_length(), BLOOM_FILTER_BITS)
        probes = [
            shiftright("fingerprint", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        grouped_bits = passages.select(explode(array(*probes)).alias("bit")).groupBy(
            shiftright("bit", 6)
        )
        indices, bitmasks = (
            grouped_bits.agg(bit_or(expr("shiftleft(1L, bit & 63)"))).toArrow().columns
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[indices.to_numpy()] = bitmasks.to_numpy()
        return cls(bits.view(np.uint64), spans or [1])

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        probes = (
            (fingerprints >> shift) & (64 * len(self.bits) - 1)
            for shift in _PROBE_SHIFTS
        )
        return np.logical_and.reduce(
            [self.bits[bit >> 6] >> (bit & 63) & 1 for bit in probes]
        )

    def hits(self, texts: _HashedCorpus) -> dict[str, np.ndarray]:
        candidates = [texts.windows(span, self.may_hold) for span in self.spans]
        return {
            name: np.concatenate([windows[name] for windows in candidates])
            for name in candidates[0]
        }


class _BenchmarkIndex:
    """An inverted index from the benchmark's sorted, distinct window hashes to the items that contain them."""

    def __init__(self, passages: pa.Table) -> None:
        sorted_passages = passages.sort_by("window")
        encoded_ids = (
            sorted_passages["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self.ids = encoded_ids.dictionary
        self.items = encoded_ids.indices.to_numpy()
        self.windows, counts = np.unique(
            sorted_passages["window"].to_numpy(), return_counts=True
        )
        self.bounds = lengths_to_offsets(counts)

    def describe(
        self, texts: _HashedCorpus, hits: dict[str, np.ndarray]
    ) -> dict[str, pa.Array]:
        """Look up the Bloom filter hits in the index and return each text's ``spans`` and ``item_ids``."""
        window_indices = np.searchsorted(self.windows, hits["window"])
        is_match = window_indices < np.searchsorted(
            self.windows, hits["window"], "right"
        )
        rows, starts, ends = (hits[name][is_match] for name in ("row", "start", "end"))
        spans = _merge_spans_by_row(texts.bounds, rows, starts, ends)
        return {
            "spans": spans,
            "item_ids": self._items(len(spans), rows, window_indices[is_match]),
        }

    def _items(
        self, n_rows: int, rows: np.ndarray, window_indices: np.ndarray
    ) -> pa.Array:
        rows, window_indices = np.divmod(np.unique(rows << 32 | window_indices), 2**32)
        counts = np.diff(self.bounds)[window_indices]
        pairs = np.zeros(0, np.int64)
        batch_starts = np.flatnonzero(
            np.diff(lengths_to_offsets(counts)[:-1] // _PAIRS_PER_BATCH, prepend=-1)
        )
        for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
            items = self.items[
                segment_indices(self.bounds[window_indices[batch]], counts[batch])
            ]
            pairs = np.union1d(
                pairs, np.repeat(rows[batch], counts[batch]) << 32 | items
            )
        pairs = pairs[
            self.ids.take(pairs % 2**32).is_valid().to_numpy(zero_copy_only=False)
        ]
        return _group_by_row(n_rows, pairs >> 32, self.ids.take(pairs % 2**32))


def _extract_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each item's distinct ``window`` hashes, with their length in words (``span``) and ``fingerprint``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            corpus = _HashedCorpus.of(batch["text"])
            spans = np.minimum(np.diff(corpus.bounds), window_size)
            for span in set(spans.tolist()) - {0}:
                windows = corpus.windows(
                    span, lambda fingerprints: np.ones(len(fingerprints), bool)
                )
                columns = {
                    "window": windows["window"],
                    "fingerprint": windows["fingerprint"].view(np.int64),
                }
                columns |= {
                    "span": spans[windows["row"]],
                    "item_id": batch["item_id"].take(windows["row"]),
                }
                yield pa.record_batch(columns).filter(columns["span"] == span)

    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    return items.mapInArrow(
        extract_windows, "window long, fingerprint long, span long, item_id string"
    ).distinct()


def _scan_documents(
    texts: DataFrame,
    sieve: _BloomFilter,
    process_hits: Callable[[_HashedCorpus, dict], dict],
    extra_schema: str,
) -> DataFrame:
    broadcast = CachedBroadcast(texts.sparkSession, (sieve, process_hits))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom_filter, process_hits = broadcast.value
        for batch in split_batches_by_size(batches):
            corpus = _HashedCorpus.of(batch["text"])
            base_columns = {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_words": np.diff(corpus.bounds),
            }
            yield pa.record_batch(
                base_columns | process_hits(corpus, bloom_filter.hits(corpus))
            )

    return texts.mapInArrow(scan, f"{_SCAN_SCHEMA}, {extra_schema}")


def _broadcast_join(
    texts: DataFrame, passages: DataFrame, sieve: _BloomFilter
) -> DataFrame:
    match_hits = _BenchmarkIndex(
        passages.select("window", "item_id").toArrow()
    ).describe
    return _scan_documents(
        texts,
        sieve,
        match_hits,
        "spans array<struct<start: long, end: long>>, item_ids array<string>",
    )


def _shuffle_join(
    texts: DataFrame, passages: DataFrame, sieve: _BloomFilter
) -> DataFrame:
    scanned = _scan_documents(
        texts,
        sieve,
        _group_hits_by_row,
        "hits array<struct<start: long, end: long, window: long>>",
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    items_by_window = passages.groupBy("window").agg(
        collect_set("item_id").alias("item_ids")
    )
    matches = join_skewed_lookup(
        scanned.select("row", inline("hits")), items_by_window, "window", "row"
    )
    doc_metadata = scanned.select(
        "row", struct("doc_id", "text_hash", "n_words").alias("document")
    )
    return (
        matches.unionByName(doc_metadata, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("document").alias("document"),
            merge_spans(
                collect_list(when(col("start").isNotNull(), struct("start", "end")))
            ).alias("spans"),
            array_distinct(flatten(collect_set("item_ids"))).alias("item_ids"),
        )
        .select("document.*", "spans", "item_ids")
    )


def _group_hits_by_row(
    texts: _HashedCorpus, hits: dict[str, np.ndarray]
) -> dict[str, pa.Array]:
    order = np.argsort(hits["row"])
    field_names = ["start", "end", "window"]
    hit_structs = pa.StructArray.from_arrays(
        [hits[name][order] for name in field_names], field_names
    )
    return {
        "hits": _group_by_row(len(texts.bounds) - 1, hits["row"][order], hit_structs)
    }


def _merge_spans_by_row(
    word_offsets: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    # Pad each text by one position so that spans from adjacent texts are not merged.
    offsets = word_offsets + np.arange(len(word_offsets))
    start_counts, end_counts = (
        np.bincount(offsets[rows] + positions, minlength=offsets[-1])
        for positions in (starts, ends)
    )
    edges = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    rows = np.searchsorted(offsets, edges[0::2], "right") - 1
    spans = pa.StructArray.from_arrays(
        [edges[0::2] - offsets[rows], edges[1::2] - offsets[rows]], ["start", "end"]
    )
    return _group_by_row(len(offsets) - 1, rows, spans)


def _group_by_row(n_rows: int, rows: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )
