"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each document as its ``k`` smallest shingle hashes, and deduplicate documents with identical shingle sets.
2. Build an inverted index on the sketch values. Similar sketches share one of their rarest values, so only those
   posting lists are probed. Boilerplate is frequent, so it is probed only if it makes up most of a document.
3. Merge posting lists with the same minimum document ID (the pivot) into a candidate group, and split each group into
   blocks of bounded size. A task compares the documents in a tile (one block or a pair of blocks), first by their
   union sketch and then by exact Jaccard similarity on the full sets.
4. Skip pairs that are already connected, so a cluster of near duplicates costs one comparison per document. Groups
   with many unconnected documents, such as pages sharing a template, are split by exact prefix filtering.
5. Compute the connected components of the resulting edges to get the duplicate clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tremorlake.llm.documents import (
    all_columns,
    select_id_and_text,
    semi_join_ids,
    anti_join_ids,
)
from tremorlake.llm.words import (
    ngram_hashes,
    lengths_to_offsets,
    segment_sums,
    split_batches_by_size,
    split_words,
)
from tremorlake.operators.components import connected_components
from tremorlake.operators.keyed import join_null_safe, join_skewed_lookup
from tremorlake.scratch import materialize

BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 2_000_000

_LINKS_AT_ONCE = 100_000
_TILE = ("pivot", "left_block", "right_block")
_NO_VALUE = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``percent``
    percent. Sketches only prune candidates, with a false negative rate of at most ``miss_rate``, and never confirm a
    match.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-9

    @property
    def least_shared(self) -> int:
        """Minimum overlap required in a full union sketch, derived from the binomial tail at the threshold."""
        k, p = self.sketch_size, self.percent / 100
        tails = accumulate(
            math.comb(k, x) * p**x * (1 - p) ** (k - x) for x in range(k + 1)
        )
        return max(1, sum(tail <= self.miss_rate for tail in tails))


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in the connected
    component) and ``kept`` (true for the document with that ID).

    Text is tokenised on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle size forms a
    single shingle. Rows with null or blank text or a null ID produce no matches and are kept. Rows with the same ID are
    treated as one document, which can match through any of its texts. Shingles are compared by their 64-bit hashes.
    ``block_documents`` only controls how the work is partitioned and does not affect the result. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    texts = select_id_and_text(documents)
    sketches = materialize(_compute_sketches(texts, similarity))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    canonical_ids = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("target")
    )
    exact_matches = join_null_safe(
        valid_sketches.select(col("doc_id").alias("source"), "digest"),
        canonical_ids,
        ["digest"],
    )
    exact_edges = exact_matches.filter(col("source") != col("target")).select(
        "source", "target"
    )

    by_digest = valid_sketches.groupBy("digest", "n_shingles")
    distinct_sketches = by_digest.agg(
        F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch")
    )
    similarity_edges = _find_similarity_edges(
        texts,
        materialize(_build_candidate_groups(distinct_sketches, similarity)),
        similarity,
        block_documents,
    )

    components = connected_components(similarity_edges.union(exact_edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    clusters = join_null_safe(components, min_ids, ["component"]).select(
        col("node").alias("doc_id"), "least"
    )
    labelled = sketches.join(clusters, "doc_id", "left").withColumn(
        "component_id", coalesce("least", "doc_id")
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return labelled.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ID in each near-duplicate cluster, breaking ties by text. Preserves all columns."""
    clusters = find_near_duplicates(documents, similarity).dropna(subset="doc_id")
    duplicate_ids = materialize(
        clusters.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    unique_docs = anti_join_ids(documents, duplicate_ids)
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = min_by(struct(*all_columns(documents)), struct("text")).alias("first")
    return unique_docs.union(
        semi_join_ids(documents, repeated_ids)
        .groupBy("doc_id")
        .agg(first_row)
        .select("first.*")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    words = split_words(texts)
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, shingle_words)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            yield ngram_hashes(word_hashes[start:end], max(end - start, 1))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            hash_sets = list(shingle_sets(batch["text"], similarity.shingle_words))
            sketches = [shingles[: similarity.sketch_size] for shingles in hash_sets]
            offsets = lengths_to_offsets([len(values) for values in sketches]).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(
                        [len(shingles) for shingles in hash_sets], pa.int64()
                    ),
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(shingles) for shingles in hash_sets],
                        pa.binary(),
                    ),
                    "sketch": pa.ListArray.from_arrays(
                        offsets, np.concatenate(sketches).view(np.int64)
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, sketch array<long>",
    )


def _build_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(pivot, doc_id, n_shingles)`` rows pairing each document with the pivots of its rarest sketch values.

    A value's pivot is the minimum document ID in its posting list. Two sketches that share ``n`` values must share one
    outside the ``n - 1`` most frequent values of either. Values unique to one sketch rank as the rarest and need no
    posting list. A pivot is not listed as a member of its own group.
    """
    variant = F.hash("digest").alias("variant")
    postings = sketches.select(
        "doc_id", "n_shingles", variant, explode("sketch").alias("value")
    )
    posting_stats = postings.groupBy("value").agg(
        count("*").alias("length"), F.min("doc_id").alias("pivot")
    )
    shared_postings = join_null_safe(
        postings,
        posting_stats.filter(col("length") > 1).hint("shuffle_hash"),
        ["value"],
    )
    ranked = shared_postings.groupBy("doc_id", "n_shingles", "variant").agg(
        sort_array(collect_list(struct("length", "value", "pivot")), asc=False).alias(
            "commonest_first"
        )
    )
    size = col("n_shingles")
    k = similarity.sketch_size
    # A set this small and any set similar to it fit entirely in their sketches, so the exact threshold applies.
    fits_in_sketch = 100 * size <= similarity.percent * k
    min_overlap = when(fits_in_sketch, ceil(size * similarity.percent / 100)).otherwise(
        ceil(least(size, lit(k)) * similarity.least_shared / k)
    )
    pivots = array_distinct(
        F.slice(col("commonest_first.pivot"), min_overlap.cast("int"), k)
    )
    return ranked.select(explode(pivots).alias("pivot"), "doc_id", size).filter(
        col("pivot") != col("doc_id")
    )


def _find_similarity_edges(
    texts: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
    may_split: bool = True,
) -> DataFrame:
    """Find edges within each block, then across the blocks of each group, skipping already connected documents."""
    n_blocks = _num_blocks(count("*"), F.sum("n_shingles"), block_documents)
    groups = materialize(members.groupBy("pivot").agg(n_blocks.alias("blocks")))
    candidates = materialize(
        semi_join_ids(texts, members.select("doc_id").union(groups.select("pivot")))
    )
    edges = materialize(
        _compare(_build_diagonal_tiles(members, groups), candidates, similarity)
    )
    multi_block_groups = groups.filter(col("blocks") > 1)
    if multi_block_groups.isEmpty():
        return edges

    labels = edges.groupBy(col("target").alias("doc_id")).agg(
        F.min("source").alias("label")
    )
    labelled_members = members.join(multi_block_groups, "pivot", "left_semi").join(
        labels, "doc_id", "left"
    )
    labelled_members = materialize(
        labelled_members.withColumn("label", coalesce("label", "doc_id"))
    )
    layouts = materialize(_group_block_layouts(labelled_members, block_documents))
    has_many_outliers = col("stray_blocks") > 1
    if may_split and not layouts.filter(has_many_outliers).isEmpty():
        texts_to_regroup = semi_join_ids(
            candidates,
            labelled_members.join(
                layouts.filter(has_many_outliers), "pivot", "left_semi"
            ),
        )
        prefix_members = materialize(_prefix_groups(texts_to_regroup, similarity))
        edges = edges.union(
            _find_similarity_edges(
                candidates, prefix_members, similarity, block_documents, may_split=False
            )
        )
        layouts = layouts.filter(~has_many_outliers)
    return edges.union(
        _compare(
            _outlier_block_pairs(labelled_members, layouts), candidates, similarity
        )
    )


def _num_blocks(
    n_documents: Column, n_shingles: Column, block_documents: int
) -> Column:
    return ceil(
        greatest(n_documents / block_documents, n_shingles / BLOCK_SHINGLES)
    ).cast("int")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks).cast("int")


def _build_diagonal_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each block with itself. The pivot is replicated to all its group's blocks to link duplicates across them."""
    n_blocks, block = col("blocks"), col("block")
    member_blocks = members.join(groups, "pivot").select(
        "pivot", "doc_id", _assign_block(n_blocks).alias("block")
    )
    pivot_blocks = groups.select(
        "pivot", "pivot", explode(sequence(lit(0), n_blocks - 1))
    )
    return member_blocks.union(pivot_blocks).withColumns(
        {"label": col("doc_id"), "left_block": block, "right_block": block}
    )


def _group_block_layouts(
    labelled_members: DataFrame, block_documents: int
) -> DataFrame:
    """Return each group's ``largest`` cluster and the block counts for that cluster and for the outliers outside it.

    A cluster is the set of documents with the same ``label``, the minimum ID each is known to be connected to.
    """
    clusters = labelled_members.groupBy("pivot", "label").agg(
        count("*").alias("size"), F.sum("n_shingles").alias("shingles")
    )
    largest = F.max(struct("size", "shingles", "label"))
    outlier_totals = (F.sum(name) - largest[name] for name in ("size", "shingles"))
    return clusters.groupBy("pivot").agg(
        largest["label"].alias("largest"),
        _num_blocks(*outlier_totals, block_documents).alias("stray_blocks"),
        _num_blocks(largest["size"], largest["shingles"], block_documents).alias(
            "other_blocks"
        ),
    )


def _prefix_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build candidate groups by prefix filtering on the full shingle sets (Xiao et al., 2008).

    The output has the same schema as ``_build_candidate_groups``. With shingles ordered rarest first, the overlap of
    two texts is bounded by the suffix starting at their first common shingle. That suffix's length determines a text's
    ``reach``, the size of the largest set it could still match. Similar texts therefore share the posting list of a
    shingle at which each one's size is within the other's ``reach``, and template shingles get no posting list.
    """
    size = col("n_shingles")
    max_match_size = col("reach")
    percent = similarity.percent
    shared_shingles = collect_list(when(col("texts") > 1, struct("texts", "shingle")))
    by_text = _shingle_document_frequencies(texts, similarity).groupBy(
        "doc_id", "variant"
    )
    ranked = by_text.agg(
        count("*").alias("n_shingles"),
        sort_array(shared_shingles, asc=False)["shingle"].alias("shared"),
    )
    suffix_length = col("place") + 1
    prefixes = ranked.select(
        "doc_id", size, posexplode("shared").alias("place", "shingle")
    )
    prefixes = prefixes.filter(100 * suffix_length >= percent * size)
    postings = materialize(
        prefixes.withColumn(
            "reach",
            floor(suffix_length.cast("long") * (100 + percent) / percent) - size,
        )
    )

    smaller_side_by_shingle = postings.filter(max_match_size >= size).groupBy("shingle")
    posting_stats = smaller_side_by_shingle.agg(
        F.min("doc_id").alias("pivot"),
        F.min(size).alias("least"),
        F.max(max_match_size).alias("farthest"),
    )
    members = join_skewed_lookup(postings, posting_stats, "shingle", "doc_id").filter(
        col("pivot") != col("doc_id")
    )
    within_size_bounds = (max_match_size >= col("least")) & (size <= col("farthest"))
    return members.filter(within_size_bounds).select("pivot", "doc_id", size).distinct()


def _shingle_document_frequencies(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per ``doc_id``, text ``variant`` and ``shingle``, with its document frequency in ``texts``.

    Postings are pre-aggregated so that each shingle is shuffled only once per batch.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            hash_sets = list(shingle_sets(batch["text"], similarity.shingle_words))
            hashes = np.concatenate(hash_sets).view(np.int64)
            row_indices = np.repeat(
                np.arange(len(hash_sets)), [len(shingles) for shingles in hash_sets]
            )[np.argsort(hashes)]
            shingles, counts = np.unique(hashes, return_counts=True)
            doc_keys = batch.drop_columns("text").to_struct_array().take(row_indices)
            yield pa.record_batch(
                {
                    "shingle": shingles,
                    "owners": pa.ListArray.from_arrays(
                        lengths_to_offsets(counts), doc_keys
                    ),
                }
            )

    variants = texts.distinct().withColumn("variant", xxhash64("text"))
    postings = variants.mapInArrow(
        build_postings,
        "shingle long, owners array<struct<doc_id: long, variant: long>>",
    )
    frequencies = postings.withColumn(
        "texts", F.sum(F.size("owners")).over(Window.partitionBy("shingle"))
    )
    return frequencies.select("shingle", "texts", inline("owners"))


def _outlier_block_pairs(labelled_members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build the remaining tiles for multi-block groups by pairing each outlier block with every block in its group.

    Outliers are the documents outside the group's largest cluster.
    """
    n_outlier_blocks = col("stray_blocks")
    n_cluster_blocks = col("other_blocks")
    block = col("block")
    is_outlier = col("label") != col("largest")
    assigned_block = when(is_outlier, _assign_block(n_outlier_blocks)).otherwise(
        n_outlier_blocks + _assign_block(n_cluster_blocks)
    )
    member_blocks = join_null_safe(
        labelled_members, layouts.filter(n_outlier_blocks > 0), ["pivot"]
    ).withColumn("block", assigned_block)
    partner_blocks = sequence(
        lit(0),
        when(is_outlier, n_outlier_blocks + n_cluster_blocks).otherwise(
            n_outlier_blocks
        )
        - 1,
    )
    block_pairs = member_blocks.select(
        "pivot", "doc_id", "label", "block", explode(partner_blocks).alias("partner")
    )
    return block_pairs.withColumns(
        {
            "left_block": least(block, "partner"),
            "right_block": greatest(block, "partner"),
        }
    )


def _compare(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the documents in each tile and return the resulting edges.

    Each edge runs from the minimum label of a connected set (``source``) to another label in that set (``target``).
    """

    def iter_tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches_by_size(batches):
            columns = [batch[name].to_pylist() for name in (*_TILE, "block", "label")]
            yield from zip(
                *columns,
                shingle_sets(batch["text"], similarity.shingle_words),
                strict=True,
            )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_overlap = similarity.least_shared
        edges = set()
        for (_, left_block, right_block), rows in groupby(
            iter_tile_rows(batches), key=lambda row: row[:3]
        ):
            blocks, labels, hash_sets = zip(*(row[3:] for row in rows), strict=True)
            left_mask = np.equal(blocks, left_block)
            right_mask = np.equal(blocks, right_block)
            merged_labels = _merge_labels(
                hash_sets,
                np.array(labels),
                left_mask,
                right_mask,
                similarity,
                min_overlap,
            )
            edges.update(
                (new, old)
                for new, old in zip(merged_labels.tolist(), labels, strict=True)
                if new != old
            )
            if len(edges) >= _LINKS_AT_ONCE:
                yield _link_batch(edges)
                edges.clear()
        yield _link_batch(edges)

    # An explicit partition count stops AQE from coalescing partitions that are small in bytes but costly to compare.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles_with_text = tiles.select(*_TILE, "block", "doc_id", "label").join(
        texts, "doc_id"
    )
    partitioned_tiles = tiles_with_text.repartition(
        n_partitions, *_TILE
    ).sortWithinPartitions(*_TILE, "doc_id")
    return partitioned_tiles.mapInArrow(compare_partition, "source long, target long")


def _link_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    sources, targets = np.array(sorted(edges), np.int64).reshape(-1, 2).T.copy()
    return pa.record_batch({"source": sources, "target": targets})


def _merge_labels(
    hash_sets: tuple[np.ndarray, ...],
    labels: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    similarity: SimilarityConfig,
    min_overlap: int,
) -> np.ndarray:
    """Merge the labels of similar left and right sets to their minimum, skipping pairs that already share a label."""
    k = similarity.sketch_size
    sizes = np.array([len(shingles) for shingles in hash_sets])
    sketches = np.full((len(hash_sets), k), _NO_VALUE)
    for sketch, shingles in zip(sketches, hash_sets, strict=True):
        sketch[: len(shingles)] = shingles[:k]

    pending_mask = right_mask & (sizes > 0)
    for i in np.flatnonzero(left_mask & (sizes > 0)):
        pending_mask[i] = False
        within_size_bounds = 100 * np.minimum(
            sizes, sizes[i]
        ) >= similarity.percent * np.maximum(sizes, sizes[i])
        candidates = np.flatnonzero(
            pending_mask & within_size_bounds & (labels != labels[i])
        )
        if len(candidates):
            overlaps, sample_sizes = union_sketch_overlap(
                sketches[i], sketches[candidates]
            )
            candidates = candidates[overlaps * k >= min_overlap * sample_sizes]
        if len(candidates):
            candidate_shingles = np.concatenate([hash_sets[j] for j in candidates])
            is_shared = (
                hash_sets[i].take(
                    np.searchsorted(hash_sets[i], candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection_sizes = segment_sums(
                is_shared, lengths_to_offsets(sizes[candidates])
            )
            matches = candidates[
                100 * intersection_sizes
                >= similarity.percent
                * (sizes[i] + sizes[candidates] - intersection_sizes)
            ]
            matched_labels = labels[[i, *matches]]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


def union_sketch_overlap(
    sketch: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``others``, return the shared value count and size of its union sketch with ``sketch``."""
    merged = np.sort(
        np.concatenate([np.broadcast_to(sketch, others.shape), others], axis=1), axis=1
    )
    is_valid = merged[:, 1:] != _NO_VALUE
    is_shared = (merged[:, 1:] == merged[:, :-1]) & is_valid
    rank = 1 + np.cumsum(is_valid & ~is_shared, axis=1)
    return (is_shared & (rank <= len(sketch))).sum(axis=1), np.minimum(
        rank[:, -1], len(sketch)
    )
