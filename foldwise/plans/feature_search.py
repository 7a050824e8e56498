"""Feature selection jobs that train cross-validated models on many feature subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.learning.annealing import (
    AnnealingConfig,
    run_feature_annealing,
    best_subset,
)
from foldwise.learning.elimination import eliminate_features
from foldwise.learning.learners import DECISION_TREE, Learner
from foldwise.learning.training_set import FoldedTable
from foldwise.passengers.columns import FEATURES, KEY, LABEL
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import resolve_output_folder, overwrite_table


def _load_raw_features(spark: SparkSession, data_dir: str, label: str) -> FoldedTable:
    features = [name for name in FEATURES if name != label]
    return FoldedTable.split(
        read_table(spark, data_dir, "passengers_train"), KEY, label, features
    )


def eliminate_features_recursively(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Learner(DECISION_TREE),
    criterion: str = "error",
    min_features: int = 1,
    label: str = LABEL,
) -> DataFrame:
    """Rank features by recursive elimination: cross-validate a tree model and drop the weakest feature at each step.

    Writes the ``steps``, every remaining feature's ``contributions`` and the ``best_step`` to
    ``elimination``, and returns the steps.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/elimination"
    training_set = _load_raw_features(spark, data_dir, label).prepared_for(learner)
    result = eliminate_features(training_set, learner, criterion, min_features)
    overwrite_table(result.contributions, f"{folder}/contributions")
    overwrite_table(result.best_step(), f"{folder}/best_step")
    return overwrite_table(result.steps, f"{folder}/steps")


def anneal_feature_subset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Learner(DECISION_TREE),
    annealing: AnnealingConfig = AnnealingConfig(protected=("cryo_sleep",)),
    label: str = LABEL,
) -> DataFrame:
    """Search feature subsets by simulated annealing, always keeping the protected features.

    Writes the ``log`` and the ``best_subset`` to ``annealing``, and returns the log.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/annealing"
    training_set = _load_raw_features(spark, data_dir, label).prepared_for(learner)
    search_log = overwrite_table(
        run_feature_annealing(training_set, learner, annealing), f"{folder}/log"
    )
    overwrite_table(best_subset(search_log), f"{folder}/best_subset")
    return search_log
