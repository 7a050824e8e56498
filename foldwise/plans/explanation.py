"""Jobs that compute feature attributions and aggregate them into per-feature contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.scores import predicted_class
from foldwise.learning.attribution import explode_attributions, explain_held_out
from foldwise.learning.fold_models import FoldModels
from foldwise.learning.learners import BOOSTED_TREES, Learner
from foldwise.learning.training_set import FoldedTable
from foldwise.operators.contributions import (
    summarize_contributions,
    compute_fold_contributions,
    find_weakest_features,
)
from foldwise.passengers.columns import FEATURES, KEY, LABEL
from foldwise.passengers.logs import RUN_KEYS, RUN_ROW_KEYS, read_logged_predictions
from foldwise.passengers.saved_trees import load_saved_trees
from foldwise.sources.tables import read_table, repartition_small_scan
from foldwise.sources.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
)


def attribute_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values of the saved models' mean log-odds for every test passenger."""
    passengers = repartition_small_scan(
        read_table(spark, data_dir, "passengers_test"), KEY
    )
    return load_saved_trees(spark, data_dir).attributions(passengers, KEY)


def explain_out_of_fold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learner: Learner = Learner(BOOSTED_TREES),
) -> DataFrame:
    """Compute feature attributions for each training passenger's out-of-fold prediction, using that fold's model.

    Returns one row per passenger, and writes one row per passenger and feature to ``attributions``.
    """
    table = FoldedTable.split(
        read_table(spark, data_dir, "passengers_train"), KEY, LABEL, FEATURES
    )
    models = FoldModels.fit(table.training_set(learner.max_bins), learner)
    columns = (
        KEY,
        "fold",
        LABEL,
        predicted_class().alias("predicted"),
        "model_output",
        "base_value",
        "attributions",
    )
    explanations = materialize(explain_held_out(models, table).select(*columns))
    overwrite_table(
        explode_attributions(explanations, FEATURES, keep=[KEY, "fold"]),
        f"{resolve_output_folder(spark, output_dir)}/attributions",
    )
    return explanations


def _compute_logged_fold_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    attributions = (
        read_table(spark, data_dir, "feature_attributions")
        .filter(F.isnotnull("attribution"))
        .distinct()
    )
    return compute_fold_contributions(
        attributions.join(read_logged_predictions(spark, data_dir), RUN_ROW_KEYS),
        RUN_KEYS,
        LABEL,
    )


def fold_feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's prediction and error contributions per logged fold."""
    return _compute_logged_fold_contributions(spark, data_dir).drop("mae")


def feature_contribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged run's feature contributions and MAE, taking the worse of the mean and median across folds."""
    return summarize_contributions(
        _compute_logged_fold_contributions(spark, data_dir), RUN_KEYS
    )


def weakest_feature_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next feature to eliminate for each logged run, by error and by prediction contribution."""
    return find_weakest_features(feature_contribution_report(spark, data_dir), RUN_KEYS)
