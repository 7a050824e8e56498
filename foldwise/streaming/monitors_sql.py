"""DuckDB reference queries for the final results of the training log streams."""

from foldwise.plans.shared_sql import OUTCOME_COUNTS, PREDICTIONS
from foldwise.plans.tuning_sql import BEST_TRIALS

FOLD_OUTCOMES = f"""
SELECT run_id, fold, {OUTCOME_COUNTS}, (tp + tn) / count(*) AS accuracy, max(scored_at) AS last_scored_at
FROM {PREDICTIONS} GROUP BY run_id, fold"""

BEST_SCORES = f"SELECT study_id, metric, n_trials, n_failed, best_trial_id, best_score FROM ({BEST_TRIALS})"
