"""Connected components of a graph of any size and diameter, by iterative graph contraction.

In each iteration, every task contracts its local components to one root each. Roots that share a node are linked to
form the next, smaller graph. Roots are chosen by a new random priority each time, which removes at least a quarter of
the nodes per iteration on average (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Iteration stops once the edges fit into a single merge of at most ``EDGES_PER_MERGE``.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from tremorlake.operators.keyed import join_null_safe
from tremorlake.schemas import record
from tremorlake.scratch import materialize

EDGES_PER_MERGE = 2_000_000


def aggregate_components(
    nodes: DataFrame, edges: DataFrame, *aggregations: Column
) -> DataFrame:
    """Return every ``node`` with ``aggregations`` over its component. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    members = labelled.withColumn("component", coalesce("component", "node"))
    components = members.groupBy("component").agg(*aggregations)
    return join_null_safe(
        members.select("node", "component"), components, ["component"]
    ).drop("component")


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Return ``(node, component)`` for each node of the ``(source, target)`` edges. The label is an arbitrary member."""
    levels = []
    for iteration in count():
        edges = materialize(edges)
        num_merges = max(ceil(2 * edges.count() / edges_per_merge), 1)
        # Local merges depend on row order and are non-deterministic, so materialize the output before any shuffle.
        roots = materialize(
            _find_local_roots(edges, iteration, num_merges, edges_per_merge)
        )
        if num_merges == 1:
            break
        nodes = roots.groupBy("node").agg(
            F.min("root").alias("component"), collect_set("root").alias("roots")
        )
        levels.append(nodes.drop("roots"))
        root_edges = nodes.select(
            explode("roots").alias("source"), col("component").alias("target")
        )
        edges = root_edges.filter(col("source") != col("target")).distinct()

    labels = roots.withColumnRenamed("root", "component")
    for level in reversed(levels):
        parent_labels = labels.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        joined = join_null_safe(level, parent_labels, ["component"], "left")
        labels = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def _find_local_roots(
    edges: DataFrame, iteration: int, num_merges: int, edges_per_merge: int
) -> DataFrame:
    node_type = edges.schema["source"].dataType
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    symmetric_edges = edges.select(
        inline(array(struct("source", "target"), reversed_edge))
    )
    # A single merge needs no shuffle. Otherwise rebalance by source, which splits skewed nodes across partitions.
    partitioned = (
        symmetric_edges.coalesce(1)
        if num_merges == 1
        else symmetric_edges.hint("rebalance", "source")
    )
    sorted_edges = partitioned.sortWithinPartitions("source")
    priorities = {
        f"{endpoint}_priority": xxhash64(endpoint, lit(iteration))
        for endpoint in ("source", "target")
    }

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= edges_per_merge:
                yield _merge_edges(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if num_rows:
            yield _merge_edges(pa.Table.from_batches(buffer))

    return sorted_edges.withColumns(priorities).mapInArrow(
        merge_partition, record(node=node_type, root=node_type)
    )


def _merge_edges(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find on ``edges``, mapping each node to the node with the smallest priority in its component."""
    endpoints = pa.concat_arrays(edges["source"].chunks + edges["target"].chunks)
    order = np.argsort(
        np.concatenate([edges["source_priority"], edges["target_priority"]])
    )
    encoded = endpoints.take(order).dictionary_encode()
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[order] = encoded.indices
    sources, targets = np.split(node_indices, 2)

    parent = np.arange(len(encoded.dictionary))
    while not np.array_equal(left := parent[sources], right := parent[targets]):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return pa.record_batch(
        {"node": encoded.dictionary, "root": encoded.dictionary.take(parent)}
    )
