"""Jobs that evaluate earlier training runs from their logged predictions and votes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.cells import text_or_placeholder
from foldwise.functions.scores import (
    COMPARED_DECIMALS,
    HARD_VOTE_QUORUM,
    outcome,
    predicted_class,
)
from foldwise.operators import metrics as scoring
from foldwise.operators.voting import get_latest_votes, aggregate_votes
from foldwise.passengers.columns import KEY, LABEL
from foldwise.passengers.logs import (
    RUN_KEYS,
    RUN_FOLD_KEYS,
    RUN_ROW_KEYS,
    read_logged_predictions,
)
from foldwise.passengers.segments import (
    DETAIL_COLUMNS,
    SEGMENT_COLUMNS,
    error_segment,
    select_passenger_details,
)
from foldwise.sources.batch_tables import KeyedTable
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import resolve_output_folder


def fold_classification_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = scoring.COUNT_METRICS,
) -> DataFrame:
    """Compute confusion matrix counts and the requested metrics for each run and fold."""
    return scoring.evaluate(
        read_logged_predictions(spark, data_dir), RUN_FOLD_KEYS, metrics
    )


def fold_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support of both classes in every fold."""
    return scoring.class_report(
        fold_classification_metrics(spark, data_dir), RUN_FOLD_KEYS
    )


def fold_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every fold; tied scores get half credit."""
    scores = fold_classification_metrics(spark, data_dir, metrics=["roc_auc"])
    return scores.selectExpr(
        *RUN_FOLD_KEYS, "tp + fn AS positives", "tn + fp AS negatives", "roc_auc"
    )


def fold_roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC of every fold from binned scores to avoid sorting them."""
    return scoring.approximate_roc_auc(
        read_logged_predictions(spark, data_dir), RUN_FOLD_KEYS
    )


def fold_precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve of every fold for decision threshold tuning."""
    return scoring.precision_recall_points(
        read_logged_predictions(spark, data_dir), RUN_FOLD_KEYS
    )


def fold_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the precision-recall curve of every fold as average precision."""
    scores = fold_classification_metrics(spark, data_dir, metrics=["average_precision"])
    return scores.selectExpr(
        *RUN_FOLD_KEYS, "n_rows", "tp + fn AS positives", "average_precision"
    )


def summed_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each run's confusion matrices across folds."""
    return scoring.confusion_matrix(
        scoring.evaluate(read_logged_predictions(spark, data_dir), RUN_KEYS), RUN_KEYS
    )


def cross_validation_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: scoring.Metrics = ("accuracy", "mae", "f1", "roc_auc"),
) -> DataFrame:
    """Aggregate fold scores by run and metric: mean, median, stddev and final score (the worse of mean and median)."""
    fold_scores = scoring.evaluate(
        read_logged_predictions(spark, data_dir), RUN_FOLD_KEYS, metrics
    )
    return scoring.summarize_fold_scores(fold_scores, RUN_KEYS, metrics).drop(
        "n_rows", "fold_scores"
    )


def _compute_run_accuracies(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = scoring.summarize_fold_scores(
        fold_classification_metrics(spark, data_dir), RUN_KEYS, ["accuracy"]
    )
    statistics = (
        F.col(f"{name}_score").alias(f"accuracy_{name}")
        for name in ("mean", "median", "std", "final")
    )
    return summary.select(*RUN_KEYS, "n_folds", "n_rows", *statistics)


def upsert_run_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert run metadata from ``cv_runs`` and accuracy from the prediction log into ``run_records``.

    Existing runs are updated and new ones inserted; runs no longer in the inputs are retained. An
    interrupted upsert leaves the table unchanged.
    """
    run_metadata = read_table(spark, data_dir, "cv_runs")
    records = run_metadata.join(
        _compute_run_accuracies(spark, data_dir), RUN_KEYS, "full"
    ).fillna(0, ["n_folds", "n_rows"])
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/run_records",
        records.schema,
        RUN_KEYS,
    )
    table.upsert(records)
    return table.read()


def compare_learners_and_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each combination of learner and encoding by the final accuracy of its best run in ``cv_runs``."""
    run_metadata = read_table(spark, data_dir, "cv_runs").fillna(
        {"encoding_name": "unknown"}
    )
    accuracy = F.round("accuracy_final", COMPARED_DECIMALS)
    combinations = (
        _compute_run_accuracies(spark, data_dir)
        .join(run_metadata, RUN_KEYS)
        .groupBy("model_name", "encoding_name")
        .agg(
            F.count("*").alias("n_runs"),
            F.min_by("run_id", F.struct(-accuracy, "run_id")).alias("best_run_id"),
            F.max(accuracy).alias("accuracy_final"),
        )
    )
    # The unpartitioned window is safe: there is one row per learner and encoding, regardless of input size.
    return combinations.withColumn(
        "place", F.rank().over(Window.orderBy(F.desc("accuracy_final")))
    )


def _aggregate_logged_votes(
    spark: SparkSession, data_dir: str, quorum: int = HARD_VOTE_QUORUM
) -> DataFrame:
    return aggregate_votes(
        get_latest_votes(read_table(spark, data_dir, "fold_votes"), RUN_ROW_KEYS),
        RUN_ROW_KEYS,
        quorum,
    )


def hard_vote(
    spark: SparkSession, data_dir: str, *, quorum: int = HARD_VOTE_QUORUM
) -> DataFrame:
    """Classify each passenger from the fold vote counts, both by quorum and by majority."""
    return _aggregate_logged_votes(spark, data_dir, quorum).select(
        *RUN_ROW_KEYS, "n_votes", "yes_votes", "hard_vote", "majority_vote"
    )


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each passenger by the mean predicted probability across folds."""
    return _aggregate_logged_votes(spark, data_dir).select(
        *RUN_ROW_KEYS, "n_votes", "mean_probability", "soft_vote"
    )


def _predictions_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    details = select_passenger_details(read_table(spark, data_dir, "passengers_train"))
    return read_logged_predictions(spark, data_dir).join(details, KEY)


def count_outcomes_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix counts and error rate by home planet and cryo sleep."""
    predictions = _predictions_with_details(spark, data_dir).withColumns(
        {name: text_or_placeholder(name) for name in SEGMENT_COLUMNS}
    )
    return (
        scoring.evaluate(predictions, [*RUN_KEYS, *SEGMENT_COLUMNS], ["mae"])
        .drop("n_rows")
        .withColumnRenamed("mae", "error_rate")
    )


def inspect_error_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's false negatives and Europa cryo-sleep true positives, with age and spending."""
    segment = error_segment(outcome(predicted_class(), F.col(LABEL)))
    positives = (
        _predictions_with_details(spark, data_dir)
        .filter(LABEL)
        .withColumn("segment", segment)
    )
    return positives.filter(F.isnotnull("segment")).select(
        *RUN_ROW_KEYS, "segment", "probability", *DETAIL_COLUMNS
    )
