"""Distributed connected components for graphs of any size and topology.

Each iteration hooks every node to its minimum neighbour and applies path halving (Liu and Tarjan, "Simple Concurrent
Labeling Algorithms for Connected Components", 2019). Between iterations, each task merges components within its
partition, so most graphs converge immediately. The edge count never grows, and no task needs an entire component.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallyhouse.llm.frames import materialize
from tallyhouse.operators.joins import salted_join

EDGE_SCHEMA = "node bigint, parent bigint"
# A task reduces its buffered edges once either limit is reached.
LINKS_AT_ONCE = 1_000_000
MAX_BUFFERED_ARRAYS = 50_000

Edges = tuple[np.ndarray, np.ndarray]


def _build_star_edges(edge_batches: list[Edges]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate(edge_batches, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    parents = nodes[roots]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def build_spanning_edges(edge_batches: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Reduce the edges while preserving connectivity: each node points to the minimum node of its local component."""
    buffer, edge_count = [], 0
    for edge_batch in edge_batches:
        buffer.append(edge_batch)
        edge_count += len(edge_batch[0])
        if edge_count >= LINKS_AT_ONCE or len(buffer) >= MAX_BUFFERED_ARRAYS:
            yield _build_star_edges(buffer)
            buffer, edge_count = [], 0
    if buffer:
        yield _build_star_edges(buffer)


def _reduce_edges(edges_df: DataFrame) -> DataFrame:
    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return build_spanning_edges(
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )

    oriented_df = edges_df.filter(col("node") != col("parent")).select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    return materialize(
        oriented_df.distinct().mapInArrow(reduce_partition, EDGE_SCHEMA), "links"
    )


def _shortcut_edges(edges_df: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Shortcut each node's minimum edge by one hop and rewire its other edges to the endpoints' minimum neighbours."""
    edges_df = salted_join(edges_df, min_neighbours_df, ["node"], "parent")
    edges_df = salted_join(
        edges_df,
        min_neighbours_df.toDF("parent", "beyond"),
        ["parent"],
        "node",
        keep_unmatched=True,
    )
    return edges_df.select(
        when(col("parent") == col("lowest"), col("node"))
        .otherwise(col("lowest"))
        .alias("node"),
        coalesce("beyond", "parent").alias("parent"),
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component_id``, the minimum node in its component. That root node is omitted.

    ``edges_df`` contains undirected edges as ``node`` and ``parent``. Duplicates, self-loops and nulls are ignored.
    """
    while True:
        edges_df = _reduce_edges(edges_df)
        endpoints_df = edges_df.unionByName(
            edges_df.select(col("parent").alias("node")), allowMissingColumns=True
        )
        min_neighbours_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("lowest"), count("*").alias("degree")
        )
        min_neighbours_df = materialize(
            min_neighbours_df.filter(col("lowest").isNotNull()), "lowest-neighbours"
        )
        if min_neighbours_df.filter(col("degree") > 1).isEmpty():
            return min_neighbours_df.select("node", col("lowest").alias("component_id"))
        edges_df = _shortcut_edges(edges_df, min_neighbours_df.drop("degree"))
