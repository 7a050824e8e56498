"""Exact Shapley values (TreeSHAP) for the tree models of a cross-validation run (Lundberg et al. 2018).

A tree's output is a sum over its leaves. A leaf has full weight for a row that satisfies every condition on
its path. An unknown feature scales that weight by its cover fraction: the fraction of training rows that
satisfied the conditions on that feature. The Shapley values of this product are integrals of a polynomial,
which Gauss-Legendre quadrature computes exactly with a few points.
Trees are broadcast in size-limited shards, and their attributions are accumulated shard by shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.matrices import RowFunction, as_vector, map_matrix_with_setup
from foldwise.learning.fold_models import FoldModels, model_path, trees_path
from foldwise.learning.learners import BOOSTED_TREES, DECISION_TREE
from foldwise.learning.level_trees import list_nodes
from foldwise.operators.lookup import row_bytes
from foldwise.session import BROADCAST_BYTES
from foldwise.sources.workspace import materialize, temporary_folder

# Trees that distinguish at most this many row patterns get a lookup table with one explanation per pattern.
_MAX_CACHED_PATTERNS = 10_000
# Per-task memory budget for the lookup tables. Trees that do not fit are explained row by row.
TABLE_BYTES = 48 << 20

# Maps each split feature's index to a mask of the levels that follow the path, and its cover fraction.
_Conditions = Mapping[int, tuple[np.ndarray, float]]
_Leaf = tuple[float, _Conditions]


def explain_trees(models: FoldModels, binned_df: DataFrame) -> DataFrame:
    """Add ``model_output``, ``base_value`` and ``attributions``, computed from the trees of each row's fold."""
    spark = binned_df.sparkSession
    n_features = len(models.binning.features)
    explained = binned_df.withColumn(
        "_explained", F.array_repeat(F.lit(0.0), 2 + n_features)
    )
    with temporary_folder(spark) as folder:
        trees = export_tree_nodes(spark, models, folder)
        n_trees, max_tree_bytes = trees.agg(
            F.count("*"), F.max(row_bytes(trees))
        ).first()
        n_shards = math.ceil(
            n_trees / max(BROADCAST_BYTES.of(spark) // max_tree_bytes, 1)
        )
        for shard in range(n_shards):
            shard_trees = trees.filter(
                (F.col("tree") * len(models.models) + F.col("fold")) % n_shards == shard
            )
            broadcast_trees = spark.sparkContext.broadcast(
                shard_trees.toArrow().sort_by("tree")
            )
            explained = explained.withColumn(
                "_more", _explain_shard(models, broadcast_trees)
            )
            running_total = F.zip_with("_explained", "_more", lambda acc, x: acc + x)
            explained = explained.withColumn("_explained", running_total).drop("_more")
            if n_shards > 1:
                explained = materialize(explained)
                broadcast_trees.destroy()
    total = F.col("_explained")
    columns = {
        "model_output": total[0],
        "base_value": total[1],
        "attributions": F.slice(total, 3, n_features),
    }
    return explained.withColumns(columns).drop("_explained")


def export_tree_nodes(
    spark: SparkSession, models: FoldModels, folder: str
) -> DataFrame:
    """Return the ``nodes`` of each ``fold`` and ``tree``. Spark ML exposes them only in saved model data."""
    models.save(spark, folder)
    if models.are_level_trees:
        return list_nodes(
            spark.read.parquet(trees_path(folder)), models.learner.name == BOOSTED_TREES
        )
    model_data = spark.read.parquet(
        *(f"{model_path(folder, fold)}/data" for fold in range(len(models.models)))
    )
    is_single_tree = models.learner.name == DECISION_TREE
    tree, node = (
        (F.lit(0), F.struct("*"))
        if is_single_tree
        else (F.col("treeID"), F.col("nodeData"))
    )
    fold = F.regexp_extract("_metadata.file_path", r"(\d+)/data/[^/]+$", 1).cast("int")
    nodes = model_data.select(
        fold.alias("fold"), tree.alias("tree"), node.alias("node")
    )
    return nodes.groupBy("fold", "tree").agg(F.collect_list("node").alias("nodes"))


def _explain_shard(models: FoldModels, trees: Broadcast[pa.Table]) -> Column:
    """Return one shard's contribution to each row's model output, base value and feature attributions."""
    is_boosted = models.learner.name == BOOSTED_TREES
    n_levels = list(map(models.binning.n_levels, models.binning.features))
    weights = [
        [1.0] if models.learner.name == DECISION_TREE else model.treeWeights
        for model in models.models
    ]

    def get_leaf_value(leaf: dict, fold: int, tree: int) -> float:
        if is_boosted:
            return 2 * weights[fold][tree] * leaf["prediction"]
        return (
            leaf["impurityStats"][1] / sum(leaf["impurityStats"]) / len(weights[fold])
        )

    def get_leaves(tree_index: int) -> list[_Leaf]:
        fold, tree, nodes = trees.value.slice(tree_index, 1).to_pylist()[0].values()
        nodes = {node["id"]: node for node in nodes}
        return [
            (get_leaf_value(leaf, fold, tree), path)
            for leaf, path in _iter_leaf_paths(
                nodes, nodes[0], {}, n_levels, is_boosted
            )
        ]

    def setup_explainer() -> RowFunction:
        explainer = TreeExplainer(get_leaves)
        tree_folds = trees.value["fold"].to_numpy()

        def explain_batch(rows: np.ndarray) -> np.ndarray:
            explanations = np.zeros((len(rows), 2 + len(n_levels)))
            for fold in np.unique(rows[:, 0]):
                fold_mask, tree_indices = rows[:, 0] == fold, np.flatnonzero(
                    tree_folds == fold
                )
                levels = rows[fold_mask, 1:].astype(np.intp, order="F")
                explanations[fold_mask] = sum(
                    explainer.explain(tree_index, levels) for tree_index in tree_indices
                )
            return explanations

        return explain_batch

    return map_matrix_with_setup(
        setup_explainer, as_vector(["fold", *models.binning.features])
    )


class TreeExplainer:
    """Explains batches within a task, reusing cached values for rows that satisfy the same conditions of a tree."""

    def __init__(self, get_leaves: Callable[[int], Sequence[_Leaf]]) -> None:
        self._leaves_of = get_leaves
        self._tables = {}
        self._spare_bytes = TABLE_BYTES

    def explain(self, tree_index: int, levels: np.ndarray) -> np.ndarray:
        """Return a tree's output, base value and per-feature Shapley values for each row."""
        if tree_index not in self._tables:
            self._tables[tree_index] = self._tabulate(
                self._leaves_of(tree_index), levels.shape[1]
            )
        if self._tables[tree_index] is None:
            return _explain_rows(self._leaves_of(tree_index), levels)
        offsets, table = self._tables[tree_index]
        return table.take(
            sum(
                level_offsets.take(levels[:, feature])
                for feature, level_offsets in offsets.items()
            ),
            axis=0,
        )

    def _tabulate(
        self, leaves: Sequence[_Leaf], n_features: int
    ) -> tuple[dict[int, np.ndarray], np.ndarray] | None:
        """Return row offsets by feature and level, and the lookup table; None if too large or there are no splits."""
        offsets = {}
        sample_rows = np.zeros((1, n_features), np.intp)
        max_patterns = min(
            _MAX_CACHED_PATTERNS, self._spare_bytes // (8 * (2 + n_features))
        )
        for feature in sorted({feature for _, path in leaves for feature in path}):
            level_masks = np.array(
                [path[feature][0] for _, path in leaves if feature in path]
            )
            _, first_levels, pattern_ids = np.unique(
                level_masks, axis=1, return_index=True, return_inverse=True
            )
            if len(sample_rows) * len(first_levels) > max_patterns:
                return None
            offsets[feature], sample_levels = pattern_ids.ravel() * len(
                sample_rows
            ), first_levels.repeat(len(sample_rows))
            sample_rows = np.tile(sample_rows, (len(first_levels), 1))
            sample_rows[:, feature] = sample_levels
        if not offsets:
            return None
        table = np.ascontiguousarray(_explain_rows(leaves, sample_rows))
        self._spare_bytes -= table.nbytes + sum(
            level_offsets.nbytes for level_offsets in offsets.values()
        )
        return offsets, table


def _iter_leaf_paths(
    nodes: Mapping[int, dict],
    node: dict,
    conditions: _Conditions,
    n_levels: Sequence[int],
    is_boosted: bool,
) -> Iterator[tuple[dict, _Conditions]]:
    """Yield each leaf under ``node`` with the conditions on its decision path."""

    def get_cover(tree_node: dict) -> float:
        # Boosted trees are regressors and store the total weight first; classifiers store one weight per class.
        return (
            tree_node["impurityStats"][0]
            if is_boosted
            else sum(tree_node["impurityStats"])
        )

    if node["leftChild"] < 0:
        yield node, conditions
        return
    feature, split_values, n_categories = node["split"].values()
    levels = np.arange(n_levels[feature])
    left_mask = (
        np.isin(levels, split_values) if n_categories > 0 else levels <= split_values[0]
    )
    level_mask, cover_fraction = conditions.get(feature, (True, 1.0))
    for child, child_mask in (
        (nodes[node["leftChild"]], left_mask),
        (nodes[node["rightChild"]], ~left_mask),
    ):
        child_conditions = {
            **conditions,
            feature: (
                level_mask & child_mask,
                cover_fraction * get_cover(child) / get_cover(node),
            ),
        }
        yield from _iter_leaf_paths(
            nodes, child, child_conditions, n_levels, is_boosted
        )


def _explain_rows(leaves: Sequence[_Leaf], levels: np.ndarray) -> np.ndarray:
    """Return a tree's output, base value and per-feature Shapley values for each row."""
    columns = np.ascontiguousarray(levels.T)
    outputs = np.zeros(len(levels))
    attributions = np.zeros(columns.shape)
    points, weights = np.polynomial.legendre.leggauss(
        max(len(path) for _, path in leaves) // 2 + 1
    )
    inclusion_probs = (points[:, None, None] + 1) / 2
    weights = weights / 2
    for value, conditions in leaves:
        # A row's pattern is a bitmask of the conditions it satisfies, which fully determines the leaf's contribution.
        features = list(conditions)
        row_patterns = sum(
            (conditions[feature][0] << bit).take(columns[feature])
            for bit, feature in enumerate(features)
        )
        outputs += value * (row_patterns == (1 << len(features)) - 1)
        if not features:
            continue
        if 1 << len(features) <= len(row_patterns):
            patterns = np.arange(1 << len(features))
        else:
            patterns, row_patterns = np.unique(row_patterns, return_inverse=True)
        is_satisfied = (patterns >> np.arange(len(features))[:, None]) & 1
        cover_fractions = np.array([[fraction] for _, fraction in conditions.values()])
        factors = is_satisfied * inclusion_probs + cover_fractions * (
            1 - inclusion_probs
        )
        integrals = np.tensordot(
            weights, factors.prod(axis=1, keepdims=True) / factors, axes=1
        )
        for feature, contributions in zip(
            features, value * (is_satisfied - cover_fractions) * integrals
        ):
            attributions[feature] += contributions.take(row_patterns)
    base_value = math.fsum(
        value * math.prod(fraction for _, fraction in path.values())
        for value, path in leaves
    )
    return np.column_stack([outputs, np.full(len(levels), base_value), attributions.T])
