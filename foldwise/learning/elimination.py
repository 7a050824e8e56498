"""Recursive feature elimination based on out-of-fold Shapley values."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_integer, require_one_of
from foldwise.functions.seeded import DEFAULT_SEED
from foldwise.learning.attribution import explode_attributions, explain_levels
from foldwise.learning.fold_models import FoldModels
from foldwise.learning.learners import WEIGHT, Learner
from foldwise.learning.packed_set import PackedSet
from foldwise.learning.training_set import TrainingSet
from foldwise.operators.contributions import (
    CRITERION_SIGNS,
    summarize_contributions,
    compute_fold_contributions,
    find_weakest_features,
)
from foldwise.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_STEPS_SCHEMA = "step int, n_features int, mae double, feature_drop string, worst_contribution double"
_REPORT_SCHEMA = "feature string, n_folds int, prediction_contribution double, error_contribution double, mae double"


@dataclass(frozen=True)
class EliminationResult:
    """One summary row per elimination step, and the contributions of the features remaining at each step."""

    steps: DataFrame
    contributions: DataFrame

    def best_step(self) -> DataFrame:
        """Return the step with the lowest MAE and its ``features``, breaking ties by fewest features."""
        features_df = self.contributions.groupBy("step").agg(
            F.sort_array(F.collect_list("feature")).alias("features")
        )
        return (
            self.steps.orderBy("mae", "n_features").limit(1).join(features_df, "step")
        )


def eliminate_features(
    training_set: TrainingSet | PackedSet,
    learner: Learner,
    criterion: str = "error",
    min_features: int = 1,
    seed: int = DEFAULT_SEED,
) -> EliminationResult:
    """Repeatedly cross-validate and drop the weakest feature until a model with ``min_features`` has been scored.

    The ``error`` criterion drops the largest error contribution; ``prediction`` drops the least important feature.
    """
    require_one_of("criterion", criterion, CRITERION_SIGNS)
    require_integer("smallest number of features", min_features, at_least=1)
    spark = training_set.spark
    features = list(training_set.binning.features)
    steps, contributions = [], []
    for step in range(len(features) - min_features + 1):
        training_set = training_set.restricted(features)
        report = _compute_contributions(training_set, learner, seed).collect()
        candidates_df = find_weakest_features(
            create_small_dataframe(spark, report, _REPORT_SCHEMA), []
        )
        weakest = candidates_df.filter(F.col("criterion") == criterion).first()
        steps.append(
            (step, len(features), report[0].mae, weakest.feature, weakest.contribution)
        )
        contributions += [(step, *row) for row in report]
        features.remove(weakest.feature)
        log.info(
            "Step %d has an error of %.4f and drops %s",
            step,
            report[0].mae,
            weakest.feature,
        )
    return EliminationResult(
        create_small_dataframe(spark, steps, _STEPS_SCHEMA),
        create_small_dataframe(spark, contributions, f"step int, {_REPORT_SCHEMA}"),
    )


def _compute_contributions(
    training_set: TrainingSet | PackedSet, learner: Learner, seed: int
) -> DataFrame:
    models = FoldModels.fit(training_set, learner, seed)
    held_out_df = (
        training_set.packed().held_out(models.models)
        if models.are_level_trees
        else training_set.by_fold()
    )
    explained_df = explain_levels(models, held_out_df, WEIGHT)
    long_df = explode_attributions(
        explained_df,
        training_set.binning.features,
        keep=["fold", training_set.label, WEIGHT, "probability"],
    )
    return summarize_contributions(
        compute_fold_contributions(long_df, [], training_set.label, WEIGHT), []
    )
