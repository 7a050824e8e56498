"""Shapley value feature attributions for a classifier's out-of-fold predictions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_columns
from foldwise.functions.cells import array_literal, row_sum
from foldwise.learning.fold_models import FoldModels
from foldwise.learning.learners import BOOSTED_TREES, LOGISTIC, linear_terms
from foldwise.learning.training_set import FoldedTable
from foldwise.learning.tree_attribution import explain_trees


def explain_held_out(models: FoldModels, table: FoldedTable) -> DataFrame:
    """Compute attributions for each row of ``table``, which must have the label and exactly the training features."""
    require_columns(table.rows, [models.label])
    if {*table.features} != {*models.binning.features}:
        raise ValueError(
            f"The features differ from those trained on: {list(models.binning.features)}"
        )
    return explain_levels(models, models.binning.transform(table.rows)).drop(
        *table.features
    )


def explain_levels(
    models: FoldModels, df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Add ``probability``, ``model_output``, ``base_value`` and ``attributions`` using each binned row's fold model.

    Attributions follow the models' feature order and sum to the model output minus the base value.
    The output is the log-odds for boosted trees and logistic regression, and the probability for other tree models.
    """
    if not models.classifies:
        raise ValueError("Only classifiers can be explained")
    explained_df = (
        explain_trees(models, df)
        if models.learner.grows_trees
        else _explain_linear(models, df, weight)
    )
    output = F.col("model_output")
    is_log_odds = models.learner.name in (BOOSTED_TREES, LOGISTIC)
    return explained_df.withColumn(
        "probability", 1 / (1 + F.exp(-output)) if is_log_odds else output
    )


def explode_attributions(
    explained_df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode each attributions array into one row per ``feature`` with its ``attribution``."""
    long_df = explained_df.select(
        *keep, F.posexplode("attributions").alias("place", "attribution")
    )
    return long_df.select(
        *keep,
        array_literal(features, "string")[F.col("place")].alias("feature"),
        "attribution",
    )


def _explain_linear(models: FoldModels, df: DataFrame, weight: str | None) -> DataFrame:
    """Compute each feature's contribution to the log-odds, minus its mean over the model's training rows."""
    binning = models.binning
    fold = F.col("fold")
    row_weight = F.expr(weight or "1")
    remaining_coefs = np.array(
        [model.coefficients.toArray() for model in models.models]
    )
    contributions = []
    for name in binning.features:
        is_categorical = name in binning.categorical
        coefs, remaining_coefs = np.hsplit(
            remaining_coefs,
            [binning.n_levels(name) if is_categorical else len(linear_terms(name))],
        )
        coefs = array_literal(coefs.tolist(), "array<double>")[fold]
        terms = (
            [coefs[F.col(name)]]
            if is_categorical
            else [coefs[i] * term for i, term in enumerate(linear_terms(name))]
        )
        contributions.append(row_sum(terms))

    other_folds = F.array_remove(F.lit(list(range(len(models.models)))), fold)
    mean_contributions = F.array(
        *(F.sum(contrib * row_weight) / F.sum(row_weight) for contrib in contributions)
    )
    means_df = (
        df.withColumn("fold", F.explode(other_folds))
        .groupBy("fold")
        .agg(mean_contributions)
    )
    means = np.array([row[1] for row in sorted(means_df.collect())])
    base_values = means.sum(axis=1) + [model.intercept for model in models.models]

    fold_means = array_literal(means.tolist(), "array<double>")[fold]
    base_value = array_literal(base_values.tolist(), "double")[fold]
    attributions = [contrib - fold_means[i] for i, contrib in enumerate(contributions)]
    output = row_sum([base_value, *attributions])
    return df.withColumns(
        {
            "model_output": output,
            "base_value": base_value,
            "attributions": F.array(attributions),
        }
    )
