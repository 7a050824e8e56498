"""Per-feature contributions to a model's predictions and prediction error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.scores import (
    COMPARED_DECIMALS,
    MAXIMIZE,
    MINIMIZE,
    conservative_score,
    predicted_class,
)

# The weakest feature has the largest error contribution or the smallest prediction contribution.
CRITERION_SIGNS = {"error": -1, "prediction": 1}


def compute_fold_contributions(
    attributions: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Average the attributions of held-out rows by ``fold`` and ``feature``.

    ``prediction_contribution`` is the mean absolute ``attribution``. ``error_contribution`` is the mean
    absolute error of the predicted class, minus that error after subtracting the attribution from the
    prediction. A positive value means the feature increases the error.
    """
    weight = F.lit(1) if weight_col is None else F.col(weight_col)
    residual = F.col(label_col).cast("double") - predicted_class().cast("double")
    attribution = F.col("attribution")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    return attributions.groupBy(*group_cols, "fold", "feature").agg(
        F.sum(weight).cast("bigint").alias("n_rows"),
        weighted_mean(F.abs(attribution)).alias("prediction_contribution"),
        weighted_mean(F.abs(residual) - F.abs(residual + attribution)).alias(
            "error_contribution"
        ),
        weighted_mean(F.abs(residual)).alias("mae"),
    )


def summarize_contributions(
    fold_contributions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate fold contributions to one row per feature, taking the worse of the mean and median."""
    return fold_contributions.groupBy(*group_cols, "feature").agg(
        F.count("*").cast("int").alias("n_folds"),
        conservative_score("prediction_contribution", MAXIMIZE).alias(
            "prediction_contribution"
        ),
        conservative_score("error_contribution", MINIMIZE).alias("error_contribution"),
        conservative_score("mae", MINIMIZE).alias("mae"),
    )


def find_weakest_features(summary: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the feature to drop under each criterion, breaking ties by ascending feature name."""

    def select_weakest(criterion: str) -> Column:
        contribution = F.col(f"{criterion}_contribution")
        strength = F.round(contribution, COMPARED_DECIMALS) * CRITERION_SIGNS[criterion]
        details = (
            F.lit(criterion).alias("criterion"),
            contribution.alias("contribution"),
        )
        return F.min(F.struct(strength.alias("strength"), "feature", *details))

    weakest_per_group = summary.groupBy(*group_cols).agg(
        F.array(*map(select_weakest, CRITERION_SIGNS)).alias("picks"),
        F.count("*").cast("int").alias("n_features"),
    )
    exploded = weakest_per_group.select(*group_cols, F.inline("picks"), "n_features")
    return exploded.select(
        *group_cols, "criterion", "feature", "contribution", "n_features"
    )
