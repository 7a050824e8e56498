"""Exact set similarity join using metric space partitioning on Jaccard distance.

Pivots partition a region into Voronoi cells. If two sets within radius ``r`` fall in different cells, then by the
triangle inequality each is at most ``2r`` farther from the other's pivot than from its own. Such sets are
replicated to the window between the two cells. Cells and windows become regions in turn, and every matching pair
is compared in exactly one of them (Jacox and Samet, 2008; Silva and Reed, 2012).

Spark splits regions level by level until each fits in a task. The task keeps splitting in memory and compares the
leaf regions by matrix multiplication. Matches are counted and merged into local components, never emitted as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    mix64,
    ranges,
    find_run_offsets,
    iter_sorted_groups,
)
from foldwise.llm.components import local_connected_components
from foldwise.operators.lookup import lookup_join
from foldwise.session import ConfigLimit
from foldwise.sources.workspace import materialize

# Maximum size of a region joined by a single task, in sets and in bytes.
MAX_REGION_SETS = ConfigLimit("spark.foldwise.llm.regionSets", 2048)
MAX_REGION_BYTES = ConfigLimit("spark.foldwise.llm.regionBytes", 12 << 20)
# Maximum number of candidate pairs to compare without splitting further.
MAX_LEAF_PAIRS = ConfigLimit("spark.foldwise.llm.leafPairs", 16_384)

MAX_PIVOTS = 8
# A cell is self-joined. A window and all its subregions join the left side with the right.
CELL, LEFT, RIGHT = 0, 1, 2

# Near-duplicates cause skew, as almost all share the same nearest pivot. A region that retains more than this
# fraction of its parent's members is split as if all pivots were equidistant, which guarantees it shrinks.
_STALLED_SPLIT_RATIO = 0.75
_MAX_MATRIX_CELLS = 1 << 22
_MEMBERS_SCHEMA = "region bigint, side bigint, parent_sets bigint, node bigint, weight bigint, elements binary"


def join_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Link sets within each region whose Jaccard similarity is at least ``threshold``.

    Args:
        sets: Rows of ``region``, a unique ``node``, its ``weight``, and ``elements`` (packed distinct 64-bit integers).

    Returns:
        One row per ``node`` and final region in which it has matches. ``n_links`` is the total weight of its
        neighbors in that region, and ``root`` is the representative of its connected component there.
    """
    spark = sets.sparkSession
    initial_columns = {
        "side": F.lit(CELL).cast("bigint"),
        "parent_sets": F.lit(None).cast("bigint"),
    }
    members = materialize(sets.withColumns(initial_columns))
    final_dfs = []
    while not (oversized := materialize(_find_oversized_regions(members))).isEmpty():
        members_with_stats = lookup_join(
            members, oversized, ["region"], spread_by="node"
        )
        final_dfs.append(
            members_with_stats.filter(F.col("n_sets").isNull()).select(members.columns)
        )
        members = materialize(
            _split_regions(members_with_stats.filter("has_pairs"), float(1 - threshold))
        )
    max_leaf_pairs = MAX_LEAF_PAIRS.of(spark)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in iter_sorted_groups(batches, "region"):
            if _count_pairs(region["side"].to_numpy()):
                yield _join_region(region.sort_by("node"), threshold, max_leaf_pairs)

    regions = (
        reduce(DataFrame.unionByName, final_dfs, members)
        .repartition("region")
        .sortWithinPartitions("region")
    )
    return regions.mapInArrow(
        join_partition, "node bigint, root bigint, n_links bigint"
    )


def assign_voronoi_regions(
    distances: np.ndarray, sides: np.ndarray, seeds: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each member to its nearest pivot's cell and replicate it to any windows within range.

    ``seeds`` are random values used to break ties. Returns the member index, child region and side of each replica.
    """
    n_pivots = distances.shape[1]
    margins = distances - distances.min(axis=1, keepdims=True)
    tiebreakers = mix64(
        seeds[:, None] + np.arange(n_pivots, dtype=np.uint64)
    ) | np.uint64(1)
    members, other = np.nonzero(margins <= 2 * radius + 1e-9)
    nearest = np.argmax(tiebreakers * (margins == 0), axis=1)[members]
    sides = sides[members]
    sides = np.where(
        (sides == CELL) & (nearest != other),
        np.where(nearest < other, LEFT, RIGHT),
        sides,
    )
    return (
        members,
        np.where(
            sides == RIGHT, other * n_pivots + nearest, nearest * n_pivots + other
        ),
        sides,
    )


def _find_oversized_regions(members: DataFrame) -> DataFrame:
    spark = members.sparkSession
    load_factor = F.greatest(
        F.count("*") / MAX_REGION_SETS.of(spark),
        F.sum(F.length("elements")) / MAX_REGION_BYTES.of(spark),
    )
    region_stats = members.groupBy("region").agg(
        F.count("*").alias("n_sets"),
        F.ceil(load_factor).alias("n_slices"),
        F.least(F.ceil(2 * load_factor), F.lit(MAX_PIVOTS)).alias("n_pivots"),
        F.coalesce(
            F.count("*") > _STALLED_SPLIT_RATIO * F.max("parent_sets"), F.lit(False)
        ).alias("stalled"),
        ((F.max("side") == CELL) | (F.min("side") != F.max("side"))).alias("has_pairs"),
    )
    return region_stats.filter((F.col("n_slices") > 1) & (F.col("n_sets") > 2))


def _split_regions(members_with_stats: DataFrame, radius: float) -> DataFrame:
    """Split regions by one level, hashing each into task-sized slices and replicating its pivots to every slice."""
    row_hash = F.xxhash64("region", "node")
    pivots = (
        members_with_stats.filter(~F.col("stalled"))
        .groupBy(
            "region", "n_slices", F.pmod(row_hash, F.col("n_pivots")).alias("pivot")
        )
        .agg(F.min_by("elements", F.struct(row_hash, "node")).alias("elements"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)))
    )
    sliced = members_with_stats.withColumns(
        {"slice": F.pmod(F.xxhash64(row_hash), F.col("n_slices")), "lot": row_hash}
    )

    def split_slice(rows: pa.Table) -> pa.Table:
        is_member = pc.is_null(rows["pivot"]).to_numpy()
        members = rows.filter(is_member)
        distances = np.ones((len(members), members["n_pivots"][0].as_py()))
        pivot_distances = _SparseSetMatrix.of(rows).distances(
            np.flatnonzero(is_member), np.flatnonzero(~is_member)
        )
        distances[:, rows["pivot"].drop_null().to_numpy()] = pivot_distances
        seeds = members["lot"].to_numpy().view(np.uint64)
        indices, child_ids, sides = assign_voronoi_regions(
            distances, members["side"].to_numpy(), seeds, radius
        )
        replicas = members.take(indices)
        regions = mix64(
            mix64(~replicas["region"].to_numpy().view(np.uint64))
            + child_ids.view(np.uint64)
        ).view(np.int64)
        passthrough_columns = {
            name: replicas[name] for name in ("node", "weight", "elements")
        }
        return pa.table(
            {
                "region": regions,
                "side": sides,
                "parent_sets": replicas["n_sets"],
                **passthrough_columns,
            }
        )

    members_and_pivots = sliced.unionByName(pivots, allowMissingColumns=True)
    return members_and_pivots.groupBy("region", "slice").applyInArrow(
        split_slice, _MEMBERS_SCHEMA
    )


def _join_region(
    region: pa.Table, threshold: Fraction, max_leaf_pairs: int
) -> pa.RecordBatch:
    sets = _SparseSetMatrix.of(region)
    nodes = region["node"].to_numpy()
    weights = region["weight"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in _iter_leaf_regions(
        sets, region["side"].to_numpy(), float(1 - threshold), max_leaf_pairs
    ):
        intersection_sizes, union_sizes = sets.overlaps(left, right)
        is_match = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        rows, columns = np.nonzero(np.triu(is_match, 1) if left is right else is_match)
        src, dst = left[rows], right[columns]
        np.add.at(n_links, src, weights[dst])
        np.add.at(n_links, dst, weights[src])
        roots = local_connected_components(len(nodes), roots[src], roots[dst])[roots]
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "n_links": n_links}
    ).filter(pa.array(n_links > 0))


def _iter_leaf_regions(
    sets: _SparseSetMatrix, sides: np.ndarray, radius: float, max_leaf_pairs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a region in memory and yield each leaf's left and right indices. For a cell, both are the same array."""
    rng = np.random.default_rng(0)
    stack = [(np.arange(len(sides)), sides, False)]
    while stack:
        members, sides, is_stalled = stack.pop()
        n_pairs = _count_pairs(sides)
        if n_pairs > max_leaf_pairs:
            n_pivots = min(ceil(sqrt(n_pairs / max_leaf_pairs)), MAX_PIVOTS)
            pivots = rng.choice(members, n_pivots, replace=False)
            distances = (
                np.ones((len(members), n_pivots))
                if is_stalled
                else sets.distances(members, pivots)
            )
            seeds = rng.integers(1 << 63, size=len(members), dtype=np.uint64)
            indices, child_ids, sides = assign_voronoi_regions(
                distances, sides, seeds, radius
            )
            order = np.argsort(child_ids)
            for start, end in pairwise(find_run_offsets(child_ids[order])):
                child = order[start:end]
                stack.append(
                    (
                        members[indices[child]],
                        sides[child],
                        len(child) > _STALLED_SPLIT_RATIO * len(members),
                    )
                )
        elif n_pairs:
            yield (
                (members, members)
                if sides[0] == CELL
                else (members[sides == LEFT], members[sides == RIGHT])
            )


def _count_pairs(sides: np.ndarray) -> int:
    n_cell, n_left, n_right = np.bincount(sides, minlength=3)
    return n_cell * (n_cell - 1) // 2 + n_left * n_right


@dataclass(frozen=True)
class _SparseSetMatrix:
    """A sparse set-by-element matrix. Elements unique to one set count toward its size but have no column."""

    sizes: np.ndarray
    bounds: np.ndarray
    columns: np.ndarray
    n_columns: int

    @classmethod
    def of(cls, rows: pa.Table) -> _SparseSetMatrix:
        elements, offsets = from_binary(rows["elements"], np.int64)
        _, inverse, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        col_ids = lengths_to_offsets(counts > 1)
        is_shared = counts[inverse] > 1
        return cls(
            np.diff(offsets),
            lengths_to_offsets(is_shared)[offsets],
            col_ids[inverse[is_shared]],
            col_ids[-1],
        )

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes, union_sizes = self.overlaps(left, right)
        return 1 - intersection_sizes / union_sizes

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between the left and right sets."""
        coords = [self._cells(left), self._cells(right)]
        is_common = np.logical_and(
            *(np.bincount(columns, minlength=self.n_columns) for _, columns in coords)
        )
        column_map = np.where(is_common, np.cumsum(is_common) - 1, -1)
        n_common = np.count_nonzero(is_common)
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        chunk_size = max(_MAX_MATRIX_CELLS // (len(left) + len(right)), 1)
        for start in range(0, n_common, chunk_size):
            dense = [
                np.zeros((len(side), min(chunk_size, n_common - start)), np.float32)
                for side in (left, right)
            ]
            for matrix, (rows, columns) in zip(dense, coords):
                chunk_columns = column_map[columns] - start
                in_chunk = (chunk_columns >= 0) & (chunk_columns < chunk_size)
                matrix[rows[in_chunk], chunk_columns[in_chunk]] = 1
            intersection_sizes += (dense[0] @ dense[1].T).astype(np.int64)
        return (
            intersection_sizes,
            self.sizes[left, None] + self.sizes[right] - intersection_sizes,
        )

    def _cells(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.bounds[members + 1] - self.bounds[members]
        return (
            np.repeat(np.arange(len(members)), lengths),
            self.columns[ranges(self.bounds[members], lengths)],
        )
