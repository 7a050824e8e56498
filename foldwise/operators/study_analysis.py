"""Analysis of a completed hyperparameter search: convergence and parameter importance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.checks import require_integer
from foldwise.functions.cells import integer_divide, safe_divide
from foldwise.functions.scores import COMPARED_DECIMALS
from foldwise.operators.lookup import lookup_join
from foldwise.operators.running import with_running_totals
from foldwise.operators.trials import (
    STUDY_METRIC_KEYS,
    as_loss,
    best_trials,
    with_best_so_far,
)
from foldwise.sources.workspace import materialize

PARAMETER_KEYS = [*STUDY_METRIC_KEYS, "param_name"]
RUNG_KEYS = [*STUDY_METRIC_KEYS, "rung"]
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?\z"
_ANY_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def study_history(trial_log: DataFrame) -> DataFrame:
    """Return every scored trial with the best score for its study and metric as of its completion."""
    best_loss = F.least("loss_before", as_loss(F.col("score")))
    return with_best_so_far(trial_log).select(
        "trial_id",
        *STUDY_METRIC_KEYS,
        "finished_at",
        "score",
        as_loss(best_loss).alias("best_so_far"),
        (best_loss - F.col("loss_total")).alias("gap_to_best"),
    )


def score_distribution(trial_log: DataFrame) -> DataFrame:
    """Return each distinct score per study and metric with the fraction of scored trials that are at least as good."""
    trials_df = (
        trial_log.filter(F.isnotnull("score"))
        .select("trial_id", *STUDY_METRIC_KEYS, "score")
        .distinct()
    )
    score_counts_df = materialize(
        trials_df.groupBy(*STUDY_METRIC_KEYS, "score").agg(
            F.count("*").alias("n_trials")
        )
    )
    ranked_df = with_running_totals(
        score_counts_df,
        [as_loss(F.col("score"))],
        STUDY_METRIC_KEYS,
        {"n_trials": F.col("n_trials")},
    )
    cumulative_count = F.coalesce("n_trials_before", F.lit(0)) + F.col("n_trials")
    return ranked_df.select(
        *score_counts_df.columns,
        (cumulative_count / F.col("n_trials_total")).alias("share_as_good"),
    )


def parameter_slices(trial_log: DataFrame, n_slices: int = 5) -> DataFrame:
    """Aggregate the scored trials of each study and metric by the value of one parameter at a time.

    Numeric values are split into up to ``n_slices`` quantile bins from ``low`` to ``high``, which works for both
    linear and logarithmic scales. Any other value is treated as a categorical ``choice``.
    """
    require_integer("number of slices", n_slices, at_least=2)
    trials_df = (
        trial_log.filter(F.isnotnull("score"))
        .select("trial_id", *STUDY_METRIC_KEYS, "score", "params")
        .distinct()
    )
    params_df = trials_df.select(
        *STUDY_METRIC_KEYS, "score", F.inline(F.array_distinct("params"))
    ).dropna()
    text = F.col("param_value")
    choice = F.when(~text.rlike(_NUMBER_PATTERN), text)
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    value_stats_df = materialize(
        params_df.groupBy(
            *PARAMETER_KEYS, choice.alias("choice"), number.alias("number")
        ).agg(
            F.count("*").alias("n"),
            F.sum("score").alias("total"),
            F.sum(F.col("score") * F.col("score")).alias("squares"),
            F.min(as_loss(F.col("score"))).alias("loss"),
        )
    )
    ranked_df = with_running_totals(
        value_stats_df, ["number"], [*PARAMETER_KEYS, "choice"], {"n": F.col("n")}
    )
    bin_index = integer_divide(
        F.coalesce("n_before", F.lit(0)) * n_slices, F.col("n_total")
    ).alias("place")
    return (
        ranked_df.groupBy(*PARAMETER_KEYS, "choice", bin_index)
        .agg(
            F.min("number").alias("low"),
            F.max("number").alias("high"),
            F.sum("n").alias("n_trials"),
            (F.sum("total") / F.sum("n")).alias("mean_score"),
            as_loss(F.min("loss")).alias("best_score"),
            (F.sum("squares") / F.sum("n")).alias("mean_square"),
        )
        .drop("place")
    )


def parameter_importance(slices_df: DataFrame) -> DataFrame:
    """Score each parameter by its main effect: the between-slice score variance, corrected for chance.

    As in omega squared, the within-slice variance is subtracted for each additional slice, so high cardinality alone
    adds no importance. ``importance`` is the share of all main effects for the study and metric, or 0 if there are none.
    """
    weight = F.col("n_trials")
    mean = F.col("mean_score")
    n_trials = F.sum(weight)
    n_slices = F.count("*")
    explained = F.sum(weight * mean * mean)
    within_variance = F.try_divide(
        F.sum(weight * F.col("mean_square")) - explained, n_trials - n_slices
    )
    between_variance = (explained - (n_slices - 1) * within_variance) / n_trials - (
        F.sum(weight * mean) / n_trials
    ) ** 2
    # Equal means leave only floating-point error, which would otherwise be normalized like a real effect.
    effect = F.when(
        between_variance > 1e-12 * F.max(mean * mean), between_variance
    ).otherwise(0.0)
    effects_df = slices_df.groupBy(PARAMETER_KEYS).agg(
        n_trials.alias("n_trials"), effect.alias("main_effect")
    )
    total_effect = F.sum("main_effect").over(Window.partitionBy(STUDY_METRIC_KEYS))
    return effects_df.withColumn(
        "importance", safe_divide(F.col("main_effect"), total_effect)
    )


def parameter_pair_slices(trial_log: DataFrame, n_slices: int = 5) -> DataFrame:
    """Aggregate the scored trials of each study and metric by the values of two parameters at a time.

    A parameter with only numeric values is split into ``n_slices`` numbered quantile bins. Any other parameter
    gets one slice per distinct string. If a trial repeats a parameter name, the first value is used.
    """
    require_integer("number of slices", n_slices, at_least=2)
    non_null_params = F.filter(
        "params",
        lambda entry: entry["param_name"].isNotNull()
        & entry["param_value"].isNotNull(),
    )
    trials_df = (
        trial_log.filter(F.isnotnull("score"))
        .select("trial_id", *STUDY_METRIC_KEYS, "score", non_null_params.alias("given"))
        .distinct()
    )
    deduped_params = F.filter(
        "given",
        lambda entry, i: F.array_position("given.param_name", entry["param_name"])
        == i + 1,
    )
    text = F.col("param_value")
    number = F.when(
        text.rlike(_ANY_NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < math.inf),
        text.try_cast("double") + 0.0,
    )
    params_df = materialize(
        trials_df.select(
            "trial_id", *STUDY_METRIC_KEYS, "score", F.inline(deduped_params)
        ).withColumn("number", number)
    )

    value_counts_df = materialize(params_df.groupBy(*PARAMETER_KEYS, "number").count())
    measures = {"n": F.col("count"), "texts": F.isnull("number").cast("bigint")}
    ranked_df = with_running_totals(
        value_counts_df, ["number"], PARAMETER_KEYS, measures
    ).filter(F.col("texts_total") == 0)
    bin_label = (
        integer_divide(F.coalesce("n_before", F.lit(0)) * n_slices, F.col("n_total"))
        .cast("string")
        .alias("digit")
    )
    binned_df = lookup_join(
        params_df,
        materialize(ranked_df.select(*PARAMETER_KEYS, "number", bin_label)),
        [*PARAMETER_KEYS, "number"],
        spread_by="trial_id",
    )

    number_if_binned = F.when(F.isnotnull("digit"), F.col("number")).alias("number")
    param_struct = F.struct(
        "param_name", F.coalesce("digit", text).alias("slice"), number_if_binned
    )
    trial_params_df = binned_df.groupBy("trial_id", *STUDY_METRIC_KEYS, "score").agg(
        F.sort_array(F.collect_list(param_struct)).alias("settings")
    )
    pairs_df = trial_params_df.select(
        "*", F.posexplode("settings").alias("at", "a")
    ).withColumn(
        "b", F.explode(F.slice("settings", F.col("at") + 2, F.size("settings")))
    )
    pair_keys = [
        F.col(side)[field].alias(f"{name}_{side}")
        for name, field in (("param", "param_name"), ("slice", "slice"))
        for side in "ab"
    ]
    bounds = [
        agg_fn(f"{side}.number").alias(f"{name}_{side}")
        for side in "ab"
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]
    best = F.min(F.struct(as_loss(F.col("score")), "trial_id", "score"))
    return pairs_df.groupBy(*STUDY_METRIC_KEYS, *pair_keys).agg(
        *bounds,
        F.count("*").alias("n_trials"),
        F.avg("score").alias("mean_score"),
        best["score"].alias("best_score"),
        best["trial_id"].alias("best_trial_id"),
    )


def scores_by_rung(trial_log: DataFrame) -> DataFrame:
    """Summarize scores per study, metric and rung, and measure how well they predict the final scores.

    ``rank_correlation`` is the Spearman correlation over completed trials. ``winner_place`` is the rank that the
    overall best trial had at that rung.
    """

    def explode_rungs(df: DataFrame, *extra_cols: str) -> DataFrame:
        exploded_df = df.select(
            *STUDY_METRIC_KEYS,
            *extra_cols,
            F.posexplode("rung_scores").alias("rung", "rung_score"),
        )
        return exploded_df.dropna(subset="rung_score")

    trials_df = (
        trial_log.select("trial_id", *STUDY_METRIC_KEYS, "score", "rung_scores")
        .dropna(subset="rung_scores")
        .distinct()
    )
    counts_df = materialize(
        explode_rungs(trials_df, "score")
        .groupBy(*RUNG_KEYS, "rung_score", "score")
        .agg(F.count("*").alias("n"))
    )
    rung_score = F.col("rung_score")
    n = F.col("n")
    n_before = F.col("n_before")
    n_total = F.col("n_total")

    def get_score_at(position: Column) -> Column:
        return F.max(
            F.when((n_before <= position) & (position < n_before + n), rung_score)
        )

    best_trials_df = explode_rungs(best_trials(trial_log, ["rung_scores"])).withColumn(
        "is_winner", F.lit(True)
    )
    summary_df = (
        _rank_scores(counts_df, "rung_score")
        .join(best_trials_df, [*RUNG_KEYS, "rung_score"], "left")
        .groupBy(RUNG_KEYS)
        .agg(
            F.sum(n).alias("n_trials"),
            (F.sum(n * rung_score) / F.sum(n)).alias("mean_score"),
            (
                get_score_at(integer_divide(n_total - 1, 2)) / 2
                + get_score_at(integer_divide(n_total, 2)) / 2
            ).alias("median_score"),
            as_loss(F.min(as_loss(rung_score))).alias("best_score"),
            as_loss(F.max(as_loss(rung_score))).alias("worst_score"),
            F.max(F.when(F.col("is_winner"), n_before + 1)).alias("winner_place"),
        )
    )
    joined_df = summary_df.join(
        _rank_correlations(counts_df.dropna(subset="score")), RUNG_KEYS, "left"
    ).fillna(0, "n_finished")
    return joined_df.select(
        *summary_df.drop("winner_place").columns,
        "n_finished",
        "rank_correlation",
        "winner_place",
    )


def _rank_scores(counts_df: DataFrame, score_col: str) -> DataFrame:
    """Return each distinct score per rung with counts of tied (``n``), better (``n_before``) and all (``n_total``) trials."""
    score_counts_df = materialize(
        counts_df.groupBy(*RUNG_KEYS, score_col).agg(F.sum("n").alias("n"))
    )
    return with_running_totals(
        score_counts_df, [as_loss(F.col(score_col))], RUNG_KEYS, {"n": F.col("n")}
    ).fillna(0, "n_before")


def _rank_correlations(completed_df: DataFrame) -> DataFrame:
    ranked_df = completed_df
    for score_col, rank_col in (("rung_score", "x"), ("score", "y")):
        # Center and double the average rank so that the values are integers and sum to zero.
        centered_rank = (
            (2 * F.col("n_before") + F.col("n") - F.col("n_total"))
            .cast("double")
            .alias(rank_col)
        )
        rank_lookup_df = materialize(
            _rank_scores(completed_df, score_col).select(
                *RUNG_KEYS, score_col, centered_rank
            )
        )
        ranked_df = lookup_join(
            ranked_df,
            rank_lookup_df,
            [*RUNG_KEYS, score_col],
            spread_by="score" if rank_col == "x" else "rung_score",
            key_source=completed_df,
        )
    n, x, y = map(F.col, "nxy")
    correlation = F.try_divide(
        F.sum(n * x * y), F.sqrt(F.sum(n * x * x) * F.sum(n * y * y))
    )
    return ranked_df.groupBy(RUNG_KEYS).agg(
        F.sum(n).alias("n_finished"),
        F.round(correlation, COMPARED_DECIMALS).alias("rank_correlation"),
    )
