"""Best-trial selection and successive halving over a tuning log. Trials are compared per study and metric."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_integer
from foldwise.functions.scores import MINIMIZE
from foldwise.operators.metrics import METRIC_DIRECTIONS
from foldwise.operators.reshape import union_all
from foldwise.operators.running import with_position, with_running_totals
from foldwise.sources.workspace import materialize

STUDY_METRIC_KEYS = ["study_id", "metric"]
_COMPLETION_ORDER = ["finished_at", "trial_id"]


def as_loss(score: Column) -> Column:
    """Negate a score unless the row's ``metric`` is minimized, so lower is better. This is its own inverse."""
    minimized_metrics = [
        name for name, direction in METRIC_DIRECTIONS.items() if direction == MINIMIZE
    ]
    return F.when(F.col("metric").isin(minimized_metrics), score).otherwise(-score)


def trial_counts() -> list[Column]:
    """Return the ``n_trials`` and ``n_failed`` aggregates. Trials must already be deduplicated."""
    return [
        F.count("*").alias("n_trials"),
        F.count_if(F.col("score").isNull()).alias("n_failed"),
    ]


def best_trial_struct(extra_cols: Sequence[str] = ()) -> Column:
    """Return an aggregate that selects the best trial as a struct. The smallest such struct is the best."""
    score = F.col("score")
    return F.min(
        F.when(
            score.isNotNull(),
            F.struct(
                as_loss(score).alias("loss"), *_COMPLETION_ORDER, score, *extra_cols
            ),
        )
    )


def best_trial(extra_cols: Sequence[str] = ()) -> list[Column]:
    """Return aggregates for the best trial's ID, score and ``extra_cols``, breaking ties by earliest completion."""
    best = best_trial_struct(extra_cols)
    aliases = {"trial_id": "best_trial_id", "score": "best_score"} | {
        name: name for name in extra_cols
    }
    return [best[field].alias(name) for field, name in aliases.items()]


def best_trials(trial_log: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the trial counts and the best trial for each study and metric.

    Duplicates cannot change which trial is best, so only the narrow columns are shuffled for deduplication.
    """
    counts_df = (
        trial_log.select(*STUDY_METRIC_KEYS, "trial_id", "score")
        .distinct()
        .groupBy(STUDY_METRIC_KEYS)
        .agg(*trial_counts())
    )
    return counts_df.join(
        trial_log.groupBy(STUDY_METRIC_KEYS).agg(*best_trial(extra_cols)),
        STUDY_METRIC_KEYS,
    )


def with_best_so_far(trial_log: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated scored trials with the running and overall minimum loss for their study and metric.

    ``loss_before`` covers trials that finished earlier and is null for the first trial. ``loss_total`` covers all.
    """
    scored_df = (
        trial_log.filter(F.isnotnull("score"))
        .select(*_COMPLETION_ORDER, *STUDY_METRIC_KEYS, "score", *extra_cols)
        .distinct()
    )
    measures = {"loss": as_loss(F.col("score"))}
    return with_running_totals(
        materialize(scored_df),
        _COMPLETION_ORDER,
        STUDY_METRIC_KEYS,
        measures,
        combine=F.min,
    )


def find_improving_trials(trial_log: DataFrame) -> DataFrame:
    """Return the trials that set a new best score for their study and metric, numbered per model and encoding."""
    group_cols = ["model_name", "encoding_name"]
    previous_best_loss = F.col("loss_before")
    is_improving = previous_best_loss.isNull() | (
        as_loss(F.col("score")) < previous_best_loss
    )
    improving_df = materialize(
        with_best_so_far(trial_log, group_cols).filter(is_improving).drop("loss_total")
    )

    sequence_number = F.col("position") + 1
    return with_position(improving_df, _COMPLETION_ORDER, group_cols).select(
        "trial_id",
        *STUDY_METRIC_KEYS,
        *group_cols,
        "score",
        as_loss(previous_best_loss).alias("previous_best"),
        sequence_number.alias("serial"),
        F.concat_ws(
            "_", *group_cols, F.lit("best_trial"), sequence_number.cast("string")
        ).alias("run_name"),
    )


def promote_top_trials(
    candidates_df: DataFrame, reduction_factor: int = 2
) -> DataFrame:
    """Rank a rung's trials by ``rung_score`` and promote the top ``1 / reduction_factor``, rounded up."""
    require_integer("reduction factor", reduction_factor, at_least=2)
    ranked_df = with_position(
        candidates_df, [as_loss(F.col("rung_score")), "trial_id"], STUDY_METRIC_KEYS
    )
    position = F.col("position")
    n_candidates = F.col("group_rows")
    promotion_exprs = {
        "n_entrants": n_candidates,
        "place": position + 1,
        "promoted": position * reduction_factor < n_candidates,
    }
    return ranked_df.withColumns(promotion_exprs).drop("position", "group_rows")


def replay_halving(
    trial_log: DataFrame, n_rungs: int = 5, reduction_factor: int = 2
) -> DataFrame:
    """Replay successive halving on logged ``rung_scores``; a trial is dropped at its first rung without a score."""
    require_integer("reduction factor", reduction_factor, at_least=2)
    remaining_df = materialize(
        trial_log.select("trial_id", *STUDY_METRIC_KEYS, "rung_scores")
        .dropna()
        .distinct()
    )
    rung_dfs = []
    for rung in range(n_rungs):
        candidates_df = remaining_df.withColumn(
            "rung_score", F.get("rung_scores", rung)
        ).filter(F.isnotnull("rung_score"))
        decisions_df = materialize(promote_top_trials(candidates_df, reduction_factor))
        rung_dfs.append(decisions_df.withColumn("rung", F.lit(rung)))
        remaining_df = decisions_df.filter("promoted").select(remaining_df.columns)
    return union_all(rung_dfs).select(
        "trial_id",
        "rung",
        *STUDY_METRIC_KEYS,
        "rung_score",
        "n_entrants",
        "place",
        "promoted",
    )
