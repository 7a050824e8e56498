"""Scoring and feature attribution for fold models stored as a table of symmetric trees.

A symmetric tree has one split per level. Split i adds 2 ** i to the leaf index when the row's value exceeds
its threshold; booleans are treated as 0 and 1, and null never exceeds a threshold. The tree outputs of a
``fold`` sum to the log-odds of that fold's model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from foldwise.functions.matrices import RowFunction, as_vector, map_matrix_with_setup
from foldwise.operators.lookup import row_bytes
from foldwise.session import BROADCAST_BYTES
from foldwise.sources.workspace import materialize


class _Tree(NamedTuple):
    model: int
    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray
    leaf_rows: np.ndarray


@dataclass(frozen=True)
class SymmetricTreeEnsemble:
    """A table's valid trees, broadcast to the executors, and the ``ignored`` ones with their validation error.

    Ensembles that exceed the broadcast limit are split into shards, each applied in a separate pass.
    """

    features: tuple[str, ...]
    tested_features: frozenset[str]
    n_models: int
    shards: Sequence[Broadcast]
    ignored: DataFrame

    @classmethod
    def load(cls, trees: DataFrame, features: Sequence[str]) -> SymmetricTreeEnsemble:
        """Validate and broadcast ``trees``, which may split only on the given numeric or boolean ``features``."""
        spark = trees.sparkSession
        checked_df = trees.withColumn("problem", _tree_validation_error(features))
        valid_df = checked_df.filter(F.col("problem").isNull()).drop("problem")
        n_bytes, folds = valid_df.agg(
            F.sum(row_bytes(valid_df)), F.sort_array(F.collect_set("fold"))
        ).first()
        n_shards = math.ceil((n_bytes or 0) / max(BROADCAST_BYTES.of(spark), 1))

        def to_tree(row: Row) -> _Tree:
            feature_indexes = np.array(
                [features.index(split.feature) for split in row.splits], dtype=np.intp
            )
            thresholds = np.array([split.threshold for split in row.splits])
            leaf_arrays = np.array(row.leaf_values), np.array(
                row.leaf_rows, dtype=float
            )
            return _Tree(
                folds.index(row.fold), feature_indexes, thresholds, *leaf_arrays
            )

        shards, split_features = [], set()
        for shard_id in range(n_shards):
            rows = valid_df.filter(
                F.pmod(F.xxhash64("tree_id"), F.lit(n_shards)) == shard_id
            ).collect()
            rows.sort(key=lambda row: row.tree_id)
            split_features.update(split.feature for row in rows for split in row.splits)
            shards.append(
                spark.sparkContext.broadcast([tuple(to_tree(row)) for row in rows])
            )
        invalid_df = checked_df.filter(F.isnotnull("problem")).select(
            "tree_id", "fold", "problem"
        )
        return cls(
            tuple(features), frozenset(split_features), len(folds), shards, invalid_df
        )

    def probabilities(self, df: DataFrame, key: str) -> DataFrame:
        """Return each row's key and ``probabilities``, one per model; null if there is no model."""
        log_odds_df = self._add_up(df, key, _make_log_odds_fn, self.n_models)
        return log_odds_df.select(
            key,
            F.transform("total", lambda x: 1 / (1 + F.exp(-x))).alias("probabilities"),
        )

    def attributions(self, df: DataFrame, key: str) -> DataFrame:
        """Return the exact Shapley values of each row's mean log-odds, one per ``feature`` used in a split."""
        totals_df = self._add_up(df, key, _make_shapley_fn, len(self.features))
        exploded_df = totals_df.select(
            key, F.posexplode("total").alias("place", "total")
        )
        split_feature_indexes = [
            i for i, name in enumerate(self.features) if name in self.tested_features
        ]
        return exploded_df.filter(F.col("place").isin(split_feature_indexes)).select(
            key,
            F.lit(list(self.features))[F.col("place")].alias("feature"),
            (F.col("total") / self.n_models).alias("attribution"),
        )

    def _add_up(
        self,
        df: DataFrame,
        key: str,
        make_row_fn: Callable[[Sequence[_Tree], int], RowFunction],
        n_outputs: int,
    ) -> DataFrame:
        """Return each row's key and ``total``, an array of ``n_outputs`` values summed over all shards."""

        def apply_shard(shard: Broadcast) -> Column:
            return map_matrix_with_setup(
                lambda: make_row_fn([_Tree(*tree) for tree in shard.value], n_outputs),
                F.col("vector"),
            )

        initial_total = (
            apply_shard(self.shards[0])
            if self.shards
            else F.lit(None).cast("array<double>")
        )
        totals_df = df.select(key, as_vector(self.features).alias("vector")).withColumn(
            "total", initial_total
        )
        for shard in self.shards[1:]:
            totals_df = materialize(totals_df).withColumn("part", apply_shard(shard))
            totals_df = totals_df.withColumn(
                "total", F.zip_with("total", "part", lambda a, b: a + b)
            ).drop("part")
        return totals_df.drop("vector")


def _tree_validation_error(features: Sequence[str]) -> Column:
    """Return a tree's validation error, or null if the tree is valid."""
    array_cols = [
        F.col(name)
        for name in ("splits.feature", "splits.threshold", "leaf_values", "leaf_rows")
    ]
    null_checks = [
        values.isNull() | F.exists(values, F.isnull) for values in array_cols
    ]
    n_leaves = F.pow(2, F.size("splits"))
    return (
        F.when(
            F.greatest(F.isnull("tree_id"), F.isnull("fold"), *null_checks),
            "null_value",
        )
        .when(
            F.exists("splits.feature", lambda name: ~name.isin(*features)),
            "unusable_feature",
        )
        .when(
            (F.size("leaf_values") != n_leaves) | (F.size("leaf_rows") != n_leaves),
            "leaf_count",
        )
    )


def _leaf_indexes(tree: _Tree, columns: np.ndarray) -> np.ndarray:
    leaves = np.zeros(columns.shape[1], dtype=np.min_scalar_type(len(tree.leaf_values)))
    for feature, threshold in zip(tree.features[::-1], tree.thresholds[::-1]):
        leaves += leaves + (columns[feature] > threshold)
    return leaves


def _make_log_odds_fn(trees: Sequence[_Tree], n_models: int) -> RowFunction:
    def compute_log_odds(rows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(rows.T)
        totals = np.zeros((n_models, len(rows)))
        for tree in trees:
            totals[tree.model] += tree.leaf_values.take(_leaf_indexes(tree, columns))
        return totals.T

    return compute_log_odds


def _make_shapley_fn(trees: Sequence[_Tree], n_features: int) -> RowFunction:
    lookup_tables = [_shapley_by_leaf(tree, n_features) for tree in trees]

    def compute_shapley_values(rows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(rows.T)
        totals = np.zeros((len(rows), n_features))
        for tree, table in zip(trees, lookup_tables):
            totals += table.take(_leaf_indexes(tree, columns), axis=0)
        return totals

    return compute_shapley_values


def _shapley_by_leaf(tree: _Tree, n_features: int) -> np.ndarray:
    """Precompute a tree's Shapley values per leaf. All rows that reach the same leaf share the same values."""
    players, player_by_level = np.unique(tree.features, return_inverse=True)
    coalitions = np.arange(1 << len(players))

    # Working up from the leaves, marginalize out each level whose feature is not in the coalition.
    coalition_values = np.tile(tree.leaf_values, (len(coalitions), 1))
    for level in reversed(range(len(tree.features))):
        child_counts = tree.leaf_rows.reshape(-1, 2, 1 << level).sum(axis=0)
        parent_counts = child_counts.sum(axis=0)
        weights = np.divide(
            child_counts,
            parent_counts,
            out=np.full_like(child_counts, 0.5),
            where=parent_counts != 0,
        )
        branches = coalition_values.reshape(len(coalitions), -1, 2, 1 << level)
        is_excluded = (coalitions >> player_by_level[level]) & 1 == 0
        branches[is_excluded] = (branches[is_excluded] * weights).sum(
            axis=2, keepdims=True
        )

    n_players = len(players)
    weight_by_size = np.array(
        [1 / (n_players * math.comb(n_players - 1, size)) for size in range(n_players)]
    )
    shapley_values = np.zeros((len(tree.leaf_values), n_features))
    for player, feature in enumerate(players):
        without_player = coalitions[(coalitions >> player) & 1 == 0]
        marginal_contributions = (
            coalition_values[without_player | (1 << player)]
            - coalition_values[without_player]
        )
        shapley_values[:, feature] = (
            weight_by_size[np.bitwise_count(without_player)] @ marginal_contributions
        )
    return shapley_values
