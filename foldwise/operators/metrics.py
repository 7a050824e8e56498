"""Classification metrics computed across any number of runs and folds at once.

All metrics are derived from class counts: rows with a predicted ``probability`` and the number of
``positives`` and ``negatives`` that received it. ``by`` lists the grouping columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.checks import require_one_of
from foldwise.functions.cells import safe_divide
from foldwise.functions.scores import (
    MAXIMIZE,
    MINIMIZE,
    conservative_score,
    predicted_class,
)
from foldwise.operators.running import with_running_totals
from foldwise.sources.workspace import materialize

# Supported metrics and their default optimization directions.
METRIC_DIRECTIONS = {
    "accuracy": MAXIMIZE,
    "mae": MINIMIZE,
    "precision": MAXIMIZE,
    "recall": MAXIMIZE,
    "f1": MAXIMIZE,
    "roc_auc": MAXIMIZE,
    "average_precision": MAXIMIZE,
}
RANKING_METRICS = ("roc_auc", "average_precision")
COUNT_METRICS = tuple(name for name in METRIC_DIRECTIONS if name not in RANKING_METRICS)
OUTCOMES = ("tp", "fp", "tn", "fn")
_CLASS_COUNT_COLUMNS = ("positives", "negatives")

# Metric names, or a mapping from metric name to optimization direction.
Metrics = Sequence[str] | Mapping[str, str]


def resolve_metric_directions(metrics: Metrics) -> dict[str, str]:
    """Validate metrics and return their optimization directions, using the defaults unless given a mapping."""
    directions = (
        dict(metrics)
        if isinstance(metrics, Mapping)
        else {name: METRIC_DIRECTIONS.get(name) for name in metrics}
    )
    if not directions:
        raise ValueError("Name at least one metric")
    for name, direction in directions.items():
        require_one_of("metric", name, METRIC_DIRECTIONS)
        require_one_of("direction", direction, (MAXIMIZE, MINIMIZE))
    return directions


def to_class_counts(
    predictions_df: DataFrame, label: str, weight: str | None = None
) -> DataFrame:
    """Add ``positives`` and ``negatives`` from ``label``, counting each prediction once or ``weight`` times."""
    row_weight = (F.lit(1) if weight is None else F.col(weight)).cast("bigint")
    positives = F.col(label).cast("bigint") * row_weight
    return predictions_df.withColumns(
        {"positives": positives, "negatives": row_weight - positives}
    )


def evaluate(
    counts_df: DataFrame, by: Sequence[str], metrics: Metrics = COUNT_METRICS
) -> DataFrame:
    """Return ``n_rows``, the confusion matrix counts and the requested metrics for each group.

    Division by zero yields 0, except that ``roc_auc`` is null for single-class groups. Probabilities are
    sorted only when a ranking metric is requested.
    """
    metric_names = list(resolve_metric_directions(metrics))
    ranking_aggs = [
        _ranking_metrics()[name].alias(name)
        for name in metric_names
        if name in RANKING_METRICS
    ]
    outcomes_df = (
        (_compute_threshold_counts(counts_df, by) if ranking_aggs else counts_df)
        .groupBy(*by)
        .agg(*outcome_counts(), *ranking_aggs)
    )
    return outcomes_df.withColumns(count_metrics()).select(
        *by, "n_rows", *OUTCOMES, *metric_names
    )


def outcome_counts() -> list[Column]:
    """Return expressions that aggregate class counts into ``tp``, ``fp``, ``tn`` and ``fn``."""
    pred = predicted_class()
    outcomes = {
        "tp": (pred, "positives"),
        "fp": (pred, "negatives"),
        "tn": (~pred, "negatives"),
        "fn": (~pred, "positives"),
    }
    return [
        F.sum(F.when(cond, F.col(column)).otherwise(0)).alias(name)
        for name, (cond, column) in outcomes.items()
    ]


def count_metrics() -> dict[str, Column]:
    """Return expressions for ``n_rows`` and the metrics derived from confusion matrix counts."""
    tp, fp, tn, fn = map(F.col, OUTCOMES)
    n_rows = tp + fp + tn + fn
    return {
        "n_rows": n_rows,
        "accuracy": safe_divide(tp + tn, n_rows),
        "mae": safe_divide(fp + fn, n_rows),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def class_report(outcomes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return per-class metrics as two rows per group, treating each class in turn as the positive class."""
    outcomes_by_class = {
        True: ("tp", "fp", "tn", "fn"),
        False: ("tn", "fn", "tp", "fp"),
    }
    class_structs = (
        F.struct(
            F.lit(label).alias("class_label"),
            *(F.col(c).alias(outcome) for c, outcome in zip(columns, OUTCOMES)),
        )
        for label, columns in outcomes_by_class.items()
    )
    metrics_df = outcomes_df.select(*by, F.inline(F.array(*class_structs))).withColumns(
        count_metrics()
    )
    support = (F.col("tp") + F.col("fn")).alias("support")
    n_predicted = (F.col("tp") + F.col("fp")).alias("n_predicted")
    return metrics_df.select(
        *by, "class_label", support, n_predicted, "precision", "recall", "f1"
    )


def confusion_matrix(outcomes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum outcome counts (e.g. across folds) into four confusion matrix rows per group, including zero counts."""
    labels_by_outcome = {
        "tn": (False, False),
        "fp": (False, True),
        "fn": (True, False),
        "tp": (True, True),
    }
    cells = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.sum(name).alias("n_rows"),
        )
        for name, (actual, predicted) in labels_by_outcome.items()
    )
    return (
        outcomes_df.groupBy(*by)
        .agg(F.array(*cells).alias("cells"))
        .select(*by, F.inline("cells"))
    )


def precision_recall_points(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return precision and recall using each distinct probability as an inclusive threshold."""
    tp, fp = (F.col(f"{name}_before") + F.col(name) for name in _CLASS_COUNT_COLUMNS)
    return _compute_threshold_counts(counts_df, by).select(
        *by,
        F.col("probability").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, F.col("positives_total")).alias("recall"),
    )


def approximate_roc_auc(
    counts_df: DataFrame, by: Sequence[str], n_bins: int = 2048
) -> DataFrame:
    """Estimate ROC AUC from probabilities rounded to steps of ``1 / n_bins``, enabling map-side aggregation.

    Only pairs less than ``1 / n_bins`` apart are affected: they may count as ties, an error of half a pair each.
    """
    binned_df = _aggregate_by_probability(
        counts_df.withColumn("probability", F.rint(F.col("probability") * n_bins)), by
    )
    group_window = Window.partitionBy(*by)
    preceding_rows = group_window.orderBy(F.desc("probability")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked_df = binned_df.withColumn(
        "positives_before",
        F.coalesce(F.sum("positives").over(preceding_rows), F.lit(0)),
    )
    totals = (F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS)
    return ranked_df.groupBy(*by).agg(
        *totals, _ranking_metrics()["roc_auc"].alias("roc_auc")
    )


def summarize_fold_scores(
    fold_scores_df: DataFrame, by: Sequence[str], metrics: Metrics
) -> DataFrame:
    """Aggregate per-fold scores into one row per group and metric, weighting folds equally.

    ``std_score`` is the population standard deviation, and ``final_score`` is the worse of the mean and median.
    Null scores are excluded from the statistics but keep their position in the ``fold_scores`` array.
    """
    directions = resolve_metric_directions(metrics)
    scores_df = fold_scores_df.unpivot(
        [*by, "fold", "n_rows"], list(directions), "metric", "score"
    )
    lower_is_better = F.col("metric").isin(
        [name for name in directions if directions[name] == MINIMIZE]
    )
    final_score = F.when(
        lower_is_better, conservative_score("score", MINIMIZE)
    ).otherwise(conservative_score("score", MAXIMIZE))
    return scores_df.groupBy(*by, "metric").agg(
        F.count("score").cast("int").alias("n_folds"),
        F.sum("n_rows").alias("n_rows"),
        F.sort_array(F.collect_list(F.struct("fold", "score")))["score"].alias(
            "fold_scores"
        ),
        F.avg("score").alias("mean_score"),
        F.median("score").alias("median_score"),
        F.stddev_pop("score").alias("std_score"),
        final_score.alias("final_score"),
    )


def _aggregate_by_probability(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*by, "probability").agg(
        *(F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS)
    )


def _compute_threshold_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct probability with its class counts, the cumulative counts above it and group totals."""
    aggregated_df = materialize(_aggregate_by_probability(counts_df, by))
    cumulative_df = with_running_totals(
        aggregated_df,
        [-F.col("probability")],
        by,
        {name: F.col(name) for name in _CLASS_COUNT_COLUMNS},
    )
    return cumulative_df.fillna(0, [f"{name}_before" for name in _CLASS_COUNT_COLUMNS])


def _ranking_metrics() -> dict[str, Column]:
    """Return aggregates over ``_compute_threshold_counts``, using doubles as pair counts can overflow bigint."""
    positives, negatives = (F.col(name).cast("double") for name in _CLASS_COUNT_COLUMNS)
    tp = F.col("positives_before") + positives
    fp = F.col("negatives_before") + negatives
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    return {
        "roc_auc": F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)),
        "average_precision": safe_divide(
            F.sum(positives * tp / (tp + fp)), F.sum(positives)
        ),
    }
