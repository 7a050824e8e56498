"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.lookup import lookup_join
from foldwise.session import ConfigLimit
from foldwise.sources.workspace import materialize, temporary_table

# Maximum number of edges that one task contracts in memory.
MAX_EDGES_PER_TASK = ConfigLimit("spark.foldwise.llm.taskEdges", 500_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge to another node, with ``component``, the smallest reachable node id.

    ``edges`` has two columns of non-null integers. Each task first contracts its local edges into stars rooted at
    their smallest nodes. Large-star and small-star rounds (Kiveris et al., 2014) then merge the stars across
    tasks. The neighbours of a high-degree node never have to be shuffled to a single task.
    """
    stars = _contract_edges(_canonicalize_edges(edges, *edges.columns))
    while not _is_star_forest(stars):
        with temporary_table(_large_star(stars)) as large_star_edges:
            stars = _contract_edges(_small_star(large_star_edges))
    return stars.union(stars.select("low", "low").distinct()).toDF("node", "component")


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute component labels for nodes 0 to ``n_nodes - 1`` in memory, using hooking and pointer jumping."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _canonicalize_edges(
    edges: DataFrame, src: str | Column, dst: str | Column
) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return oriented_edges.filter(F.col("high") != F.col("low")).distinct()


def _contract_edges(edges: DataFrame) -> DataFrame:
    max_edges = MAX_EDGES_PER_TASK.of(edges.sparkSession)

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.concatenate([table["high"], table["low"]], dtype=np.int64),
            return_inverse=True,
        )
        roots = nodes[local_connected_components(len(nodes), *np.split(endpoints, 2))]
        return pa.record_batch(
            {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), max_edges):
                buffer.append(batch.slice(start, max_edges))
                if sum(map(len, buffer)) >= max_edges:
                    yield build_stars(buffer)
                    buffer = []
        if buffer:
            yield build_stars(buffer)

    # Coalesce partitions up to the edge limit, since contracting more edges per task leaves fewer rounds.
    with temporary_table(edges) as materialized_edges:
        n_partitions = ceil(materialized_edges.count() / max_edges) or 1
        return materialize(
            materialized_edges.coalesce(n_partitions).mapInArrow(
                contract_partition, "high bigint, low bigint"
            )
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("low", "high")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges), {"node": F.col("low")}, spread_by="high"
    )
    return _canonicalize_edges(joined, "high", F.coalesce("least", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges), {"node": F.col("high")}, spread_by="low"
    )
    return _canonicalize_edges(
        joined,
        F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")),
        "least",
    )
