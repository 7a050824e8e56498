"""DuckDB reference queries for the evaluation jobs."""

from foldwise.plans.shared_sql import (
    OUTCOME_COUNTS,
    PREDICTIONS,
    SPENDING_TOTALS,
    TEXT_OR_PLACEHOLDER,
    UNION,
    render_per_column,
)

FOLD_METRICS = f"""
SELECT run_id, fold, count(*) AS n_rows, {OUTCOME_COUNTS},
    (tp + tn) / n_rows AS accuracy, (fp + fn) / n_rows AS mae,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM {PREDICTIONS} GROUP BY run_id, fold"""

CLASS_REPORT = f"""
SELECT * EXCLUDE (hits), hits / greatest(n_predicted, 1) AS precision, hits / greatest(support, 1) AS recall,
    2 * hits / greatest(support + n_predicted, 1) AS f1
FROM (
    SELECT run_id, fold, class_label, count(*) FILTER (transported = class_label) AS support,
        count(*) FILTER (predicted = class_label) AS n_predicted,
        count(*) FILTER (transported = class_label AND predicted = class_label) AS hits
    FROM (SELECT *, unnest([false, true]) AS class_label FROM {PREDICTIONS}) GROUP BY ALL
)"""

# Rank-sum (Mann-Whitney U) formula for AUC; tied scores get their average rank.
ROC_AUC = f"""
SELECT run_id, fold, count(*) FILTER (transported) AS positives, count(*) FILTER (NOT transported) AS negatives,
    (sum(mean_rank) FILTER (transported) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM {PREDICTIONS} WINDOW rising AS (PARTITION BY run_id, fold ORDER BY probability)
)
GROUP BY run_id, fold"""

_ROWS_AS_THRESHOLDS = f"""(
    SELECT *, count(*) FILTER (transported) OVER falling AS tp, count(*) FILTER (NOT transported) OVER falling AS fp,
        count(*) FILTER (transported) OVER (PARTITION BY run_id, fold) AS positives
    FROM {PREDICTIONS} WINDOW falling AS (PARTITION BY run_id, fold ORDER BY probability DESC)
)"""

PRECISION_RECALL_POINTS = f"""
SELECT DISTINCT run_id, fold, probability AS threshold, tp, fp,
    tp / (tp + fp) AS precision, tp / greatest(positives, 1) AS recall
FROM {_ROWS_AS_THRESHOLDS}"""

AVERAGE_PRECISION = f"""
SELECT run_id, fold, count(*) AS n_rows, positives,
    coalesce(avg(tp / (tp + fp)) FILTER (transported), 0) AS average_precision
FROM {_ROWS_AS_THRESHOLDS} GROUP BY ALL"""

CONFUSION_MATRICES = f"""
SELECT run_id, actual, said AS predicted, count(*) FILTER (transported = actual AND cells.predicted = said) AS n_rows
FROM (
    SELECT *, unnest([false, false, true, true]) AS actual, unnest([false, true, false, true]) AS said
    FROM {PREDICTIONS}
) AS cells
GROUP BY run_id, actual, said"""

_METRIC_SUMMARY = """
SELECT run_id, '@' AS metric, count(@)::INTEGER AS n_folds, avg(@) AS mean_score, median(@) AS median_score,
    stddev_pop(@) AS std_score,
    CASE WHEN '@' = 'mae' THEN greatest(avg(@), median(@)) ELSE least(avg(@), median(@)) END AS final_score
FROM scores GROUP BY run_id"""

RUN_SUMMARIES = f"""
WITH scores AS (FROM ({FOLD_METRICS}) JOIN ({ROC_AUC}) USING (run_id, fold))
{render_per_column(_METRIC_SUMMARY, ["accuracy", "mae", "f1", "roc_auc"], UNION)}"""

_RUN_ACCURACIES = f"""(
    SELECT run_id, count(*)::INTEGER AS n_folds, sum(n_rows)::BIGINT AS n_rows, avg(accuracy) AS accuracy_mean,
        median(accuracy) AS accuracy_median, stddev_pop(accuracy) AS accuracy_std,
        least(accuracy_mean, accuracy_median) AS accuracy_final
    FROM ({FOLD_METRICS}) GROUP BY run_id
)"""

RUN_RECORDS = f"""
SELECT * REPLACE (coalesce(n_folds, 0) AS n_folds, coalesce(n_rows, 0) AS n_rows)
FROM cv_runs FULL JOIN {_RUN_ACCURACIES} USING (run_id)"""

LEARNER_RANKING = f"""
SELECT *, rank() OVER (ORDER BY accuracy_final DESC)::INTEGER AS place FROM (
    SELECT model_name, coalesce(encoding_name, 'unknown') AS encoding_name, count(*) AS n_runs,
        first(run_id ORDER BY round(accuracy_final, 9) DESC, run_id) AS best_run_id,
        max(round(accuracy_final, 9)) AS accuracy_final
    FROM cv_runs JOIN {_RUN_ACCURACIES} USING (run_id) GROUP BY 1, 2
)"""

VOTE_TALLIES = """
SELECT run_id, row_id, count(*)::INTEGER AS n_votes, (count(*) FILTER (probability > 0.5))::INTEGER AS yes_votes,
    yes_votes >= 5 AS hard_vote, avg(probability) AS mean_probability, round(mean_probability, 9) > 0.5 AS soft_vote
FROM (
    FROM fold_votes WHERE probability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, row_id, fold ORDER BY scored_at DESC, probability DESC) = 1
)
GROUP BY run_id, row_id"""

HARD_VOTES = f"""
SELECT run_id, row_id, n_votes, yes_votes, hard_vote, yes_votes > n_votes / 2 AS majority_vote FROM ({VOTE_TALLIES})"""

SOFT_VOTES = (
    f"SELECT run_id, row_id, n_votes, mean_probability, soft_vote FROM ({VOTE_TALLIES})"
)

_WITH_PASSENGERS = f"{PREDICTIONS} JOIN (SELECT * EXCLUDE (transported) FROM passengers_train) USING (row_id)"

SEGMENT_OUTCOMES = f"""
SELECT run_id, {render_per_column(f"{TEXT_OR_PLACEHOLDER} AS @", ["home_planet", "cryo_sleep"])}, {OUTCOME_COUNTS},
    (fp + fn) / count(*) AS error_rate
FROM {_WITH_PASSENGERS} GROUP BY 1, 2, 3"""

ERROR_SEGMENTS = f"""
SELECT run_id, row_id, CASE WHEN predicted THEN 'europa_cryo_hit' ELSE 'false_negative' END AS segment,
    probability, home_planet, cryo_sleep, age, {SPENDING_TOTALS}
FROM {_WITH_PASSENGERS}
WHERE transported AND (NOT predicted OR (home_planet = 'Europa' AND cryo_sleep))"""
