"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily, longest chunk first. Its smallest chunk is then swapped for two unpacked chunks if
they leave less unused space. Chunks are hash-partitioned into pools of bounded size that are packed independently;
each pool is a representative sample of chunk lengths and wastes about half a sequence.
"""

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tremorlake.llm.documents import all_columns, select_id_and_text
from tremorlake.llm.tokens import ENCODE_BATCH_BYTES, broadcast_encoder
from tremorlake.llm.words import (
    lengths_to_offsets,
    segment_indices,
    split_batches_by_size,
)
from tremorlake.scratch import materialize

SEQUENCE_TOKENS = 2048
CHUNKS_PER_POOL = 32_768


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks only if it exceeds ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. ``ids`` holds little-endian unsigned 32-bit token ids, and
    ``start`` is the chunk's token offset in the document. Null or empty text yields only the EOS token. Duplicate rows
    and rows with a null id are chunked independently. Other columns are ignored regardless of their names, and empty
    input produces no chunks.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, ENCODE_BATCH_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            chunk_idx = segment_indices(np.zeros_like(counts), counts)
            lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
            buffers = [
                None,
                pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_size: int = CHUNKS_PER_POOL
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset`` in it, replacing any columns with those names.

    Packing reads only ``length``, which must be between 1 and ``capacity``. The other columns are materialized once
    and joined back to the assignments. Every row, including duplicates, is assigned exactly once. Empty input returns
    an empty result.
    """
    row = struct(*all_columns(chunks.drop("sequence_id", "offset"))).alias("row")
    # Materialize the row ids to keep them stable. They distinguish duplicate rows and distribute them across pools.
    indexed = materialize(
        chunks.select(row, monotonically_increasing_id().alias("number"))
    )
    n_pools = max(1, math.ceil(indexed.count() / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        lengths = pool["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every piece must have between 1 and {capacity} tokens")
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_index, bin_items in enumerate(best_two_fit(lengths.tolist(), capacity)):
            sequence_ids[bin_items] = bin_index * n_pools + pool["pool"][0].as_py()
            offsets[bin_items] = lengths_to_offsets(lengths[bin_items])[:-1]
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pools = indexed.select(
        "number", "row.length", pmod(xxhash64("number"), lit(n_pools)).alias("pool")
    )
    by_pool = pools.repartition(n_pools, "pool").groupBy("pool")
    assignments = by_pool.applyInArrow(
        pack_pool, "number long, sequence_id long, offset long"
    )
    return indexed.join(assignments, "number").select("row.*", "sequence_id", "offset")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize, chunk and pack documents into training sequences. See ``assemble_sequences`` for the output schema."""
    return assemble_sequences(
        pack_chunks(
            tokenize_and_chunk(documents, tokenizer_path, capacity, eos_id), capacity
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per training sequence.

    Returns ``sequence_id``, ``ids`` (encoded as in ``tokenize_and_chunk``) and ``pieces`` (the metadata of each chunk).
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    ids = aggregate(
        col("parts.ids"), lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    chunk_metadata = transform("parts", lambda chunk: chunk.dropFields("ids"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), chunk_metadata.alias("pieces")
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins of size ``capacity`` and yield the item indices of each bin."""
    unpacked = _UnpackedItems(lengths, capacity)
    while unpacked.lengths:
        bin_items, gap = [], capacity
        while length := unpacked.longest_within(gap):
            bin_items.append(unpacked.take(length))
            gap -= length
        while gap and (
            pair := unpacked.tightest_pair(
                gap + (smallest := lengths[bin_items[-1]]), beating=smallest
            )
        ):
            replacements = [unpacked.take(length) for length in pair]
            unpacked.put(bin_items.pop(), smallest)
            bin_items = sorted(
                bin_items + replacements, key=lengths.__getitem__, reverse=True
            )
            gap -= sum(pair) - smallest
        yield bin_items


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: Sequence[int], capacity: int) -> None:
        self.items = defaultdict(list)
        for index, length in enumerate(lengths):
            self.items[length].append(index)
        self.lengths = sorted(self.items)
        self.counts = np.bincount(lengths, minlength=capacity + 1)

    def longest_within(self, gap: int) -> int:
        """Return the longest available length that fits in ``gap``, or 0 if none fits."""
        position = bisect_right(self.lengths, gap)
        return self.lengths[position - 1] if position else 0

    def tightest_pair(self, gap: int, beating: int) -> tuple[int, int] | None:
        """Return the two item lengths with the largest sum that fits in ``gap``, or None unless it exceeds ``beating``.

        Ties go to the most balanced pair, which saves short items for small gaps.
        """
        available = np.flatnonzero(self.counts[: gap + 1])
        shorter = available[: np.searchsorted(available, gap // 2, "right")][::-1]
        longer = available[np.searchsorted(available, gap - shorter, "right") - 1]
        sums = (shorter + longer) * ((longer > shorter) | (self.counts[shorter] > 1))
        if not len(sums) or sums[best := sums.argmax()] <= beating:
            return None
        return int(longer[best]), int(shorter[best])

    def take(self, length: int) -> int:
        self.counts[length] -= 1
        if len(self.items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self.items[length].pop()

    def put(self, index: int, length: int) -> None:
        self.counts[length] += 1
        if not self.items[length]:
            insort(self.lengths, length)
        self.items[length].append(index)
