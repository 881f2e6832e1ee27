"""Connected components by iterative graph contraction.

Each task merges its edges into local components, each labelled with one of its nodes. A node that
appears in several tasks links their labels, and those links form the next, much smaller graph.
Labels are chosen in a new pseudo-random order each iteration, so even a long chain shrinks by a
constant factor, and the number of iterations is logarithmic in the graph size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.operators.skew import lookup_join
from flagfall.session import register_module_by_value
from flagfall.sources.scratch import materialize

register_module_by_value(__name__)

EDGES_PER_CHUNK = 2_000_000
# Tasks with too few edges barely contract the graph, which would add many iterations.
MIN_EDGES_PER_TASK = 20_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` with its `component`, identified by a representative node.

    `edges` is an undirected edge list with two columns of the same type. No task holds more than
    about `edges_per_chunk` edges at a time, and the edges of a high-degree node are spread over as
    many tasks as needed.
    """
    levels = []
    for seed in count():
        contracted = materialize(_contract(edges, seed, edges_per_chunk))
        levels.append(
            contracted.filter(F.col("name") == F.col("component")).drop("name")
        )
        edges = contracted.filter(F.col("name") != F.col("component")).select(
            "name", "component"
        )
        if edges.isEmpty():
            break

    labels = levels.pop()
    for level in reversed(levels):
        joined = lookup_join(
            level, labels.toDF("component", "merged_into"), ["component"], "node"
        )
        component = F.coalesce("merged_into", "component").alias("component")
        labels = materialize(joined.select("node", component))
    return labels


def _contract(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Return one row per node and local label (`name`), with the minimum label as `component`."""
    node_type = edges.dtypes[0][1]
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )
        for column in edges.columns
    ]
    return (
        edges.select(
            F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
        )
        .select("low.*", "high.*")
        .toDF("low_rank", "low", "high_rank", "high")
        .distinct()
        .repartitionByRange("high_rank", "low_rank")
        .coalesce(edges.count() // MIN_EDGES_PER_TASK + 1)
        .mapInArrow(
            partial(_merge_chunks, size=edges_per_chunk),
            f"node {node_type}, name {node_type}",
        )
        .repartition("node")
        .distinct()
        .withColumn("component", F.min("name").over(Window.partitionBy("node")))
    )


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for offset in range(0, len(batch), size):
            buffer.append(batch.slice(offset, size))
            n_buffered += len(buffer[-1])
            if n_buffered >= size:
                yield _local_components(pa.Table.from_batches(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield _local_components(pa.Table.from_batches(buffer))


def _local_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node in its local component."""
    edges = edges.sort_by("low_rank")
    nodes = pa.concat_arrays(
        edges["low"].chunks + edges["high"].chunks
    ).dictionary_encode()
    root = min_component_labels(
        len(nodes.dictionary), nodes.indices.to_numpy().reshape(2, -1)
    )
    return pa.record_batch(
        {"node": nodes.dictionary, "name": nodes.dictionary.take(root)}
    )


def min_component_labels(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the minimum 0-based node ID in each node's component. Each column is one edge."""
    root = np.arange(n_nodes, dtype=edges.dtype)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root
