"""Jobs that tune hyperparameters and analyse the trial logs of earlier searches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.checks import require_integer
from foldwise.functions.scores import HARD_VOTE_QUORUM
from foldwise.functions.seeded import DEFAULT_SEED
from foldwise.learning.halving import run_halving
from foldwise.learning.learners import DEFAULT_SETTINGS, RANDOM_FOREST
from foldwise.learning.runs import RunStore
from foldwise.learning.search import SEARCH_SPACES, Choice, Range, Search, read_ranges
from foldwise.learning.study import run_study
from foldwise.operators import study_analysis, trials
from foldwise.operators.proposals import SERIES_KEYS, propose_trials
from foldwise.operators.search_space import (
    draw_parameters,
    invalid_parameters,
    valid_parameters,
)
from foldwise.passengers.features import MIXED, NOT_ENCODED, RAW
from foldwise.plans.feature_sets import FeatureSet
from foldwise.plans.prediction import predict_submissions
from foldwise.plans.preparation import Preparation, run_stages
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import resolve_output_folder, overwrite_table

# Random forest hyperparameters that are tuned even if the search space omits them.
FOREST_RANGES = {
    "criterion": Choice(["gini", "entropy"]),
    "row_share": Range(0.3, 1.0),
    "min_gain": Range(0.0, 0.1),
}
_SQL_TYPES = {int: "int", float: "double", str: "string"}


def _extract_param_columns(learner: str, param_names: Iterable[str]) -> list[Column]:
    param_types = {
        name: _SQL_TYPES[type(default)]
        for name, default in DEFAULT_SETTINGS[learner].items()
    }
    return [
        F.get_json_object("params", f"$.{name}").cast(param_types[name]).alias(name)
        for name in param_names
    ]


def tune_hyperparameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search: Search = Search(),
    encoding: str = NOT_ENCODED,
    pairs_dir: str | None = None,
) -> DataFrame:
    """Tune hyperparameters with cross-validation, recording every new best trial with its models.

    Features come from the raw rows or the train/test pair at ``<pairs_dir>/<encoding>``. All trials are written to
    the ``trials`` table. Rerun with the same ``output_dir`` to resume an interrupted search or to add trials.
    """
    features = FeatureSet.open(spark, data_dir, encoding, pairs_dir)
    study = run_study(
        features.folded(),
        search,
        RunStore(spark, resolve_output_folder(spark, output_dir)),
        features.data,
    )
    param_columns = _extract_param_columns(search.learner, search.space)
    fold_scores = F.col("fold_scores").alias(
        "fold_accuracies" if search.objective == "accuracy" else "fold_scores"
    )
    return study.select(
        "trial", *param_columns, "n_rows", fold_scores, "score", "is_best", "serial"
    )


def tune_with_halving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search: Search = Search(),
    n_rungs: int = 5,
    factor: int = 2,
) -> DataFrame:
    """Tune hyperparameters by successive halving, pruning low-scoring trials as samples grow to reduce cost.

    Writes all hyperparameters and rung scores to ``halving/rungs``. Trials that pass the last rung are
    cross-validated on all rows. ``halving/finalists`` stores their scores and flags the best trial, which is
    recorded with its models under the ``run_name`` in that table.
    """
    require_integer("reduction factor", factor, at_least=2)
    folder = resolve_output_folder(spark, output_dir)
    features = FeatureSet.open(spark, data_dir, RAW)
    halving = run_halving(
        features.folded(),
        search,
        RunStore(spark, folder),
        features.data,
        n_rungs,
        factor,
    )
    overwrite_table(halving.finalists, f"{folder}/halving/finalists")
    rungs = overwrite_table(halving.rungs, f"{folder}/halving/rungs")
    depth = F.get_json_object("params", "$.max_depth").cast("int")
    score = F.col("score").alias(search.objective)
    return rungs.select(
        "trial",
        "rung",
        depth.alias("max_depth"),
        "n_samples",
        "n_validation",
        score,
        "promoted",
    )


def tune_from_search_space(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pairs_dir: str | None = None,
    model_name: str = "random_trees",
    n_trials: int = 500,
    ranges: Mapping[str, Range | Choice] | None = None,
    quorum: int | None = HARD_VOTE_QUORUM,
) -> DataFrame:
    """Tune a random forest by successive halving and generate submissions from the best trial.

    Reads the train/test pair from ``<pairs_dir>/Mixed``, or prepares it first if ``pairs_dir`` is not set.
    The search space comes from the model's rows in ``search_spaces``, with ``ranges`` as overrides. Unusable
    rows are written to ``reports/unused_parameters``. All trials are written to ``halving/trials`` and returned.
    """
    folder = resolve_output_folder(spark, output_dir)
    search_spaces = read_table(spark, data_dir, "search_spaces")
    table_ranges, unused_df = read_ranges(
        search_spaces.filter(F.col("model_name") == model_name), RANDOM_FOREST
    )
    overwrite_table(unused_df, f"{folder}/reports/unused_parameters")
    defaults = DEFAULT_SETTINGS[RANDOM_FOREST]
    fixed_ranges = {
        name: Range(value, value)
        for name, value in defaults.items()
        if name in SEARCH_SPACES[RANDOM_FOREST]
    }
    search = Search(
        RANDOM_FOREST,
        n_trials,
        {**fixed_ranges, **FOREST_RANGES, **table_ranges, **(ranges or {})},
        model_name=model_name,
    )
    if pairs_dir is None:
        run_stages(spark, data_dir, folder, Preparation())
    features = FeatureSet.open(
        spark, data_dir, MIXED, pairs_dir or f"{folder}/selected"
    )

    halving = run_halving(
        features.folded(), search, RunStore(spark, folder), features.data
    )
    best_trial = halving.finalists.filter("is_best").first()
    predict_submissions(
        spark, data_dir, folder, run_name=best_trial.run_name, quorum=quorum
    )
    rung_scores = F.sort_array(F.collect_list(F.struct("rung", "score")))[
        "score"
    ].alias("rung_accuracies")
    finalists_df = halving.finalists.select(
        "trial", F.col("fold_scores").alias("fold_accuracies"), "score", "run_name"
    )
    study = (
        halving.rungs.groupBy("trial", "params")
        .agg(rung_scores)
        .join(finalists_df, "trial", "left")
    )
    trial_columns = [
        "trial",
        *_extract_param_columns(RANDOM_FOREST, search.ranges),
        F.lit(features.train.count()).cast("bigint").alias("n_rows"),
    ]
    return overwrite_table(
        study.select(*trial_columns, *study.drop("trial", "params").columns),
        f"{folder}/halving/trials",
    )


def draw_trial_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_trials: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample hyperparameters reproducibly from each model's search space.

    Parameters that cannot be sampled are written to ``reports/invalid_parameters`` with the reason.
    """
    search_spaces = read_table(spark, data_dir, "search_spaces")
    overwrite_table(
        invalid_parameters(search_spaces),
        f"{resolve_output_folder(spark, output_dir)}/reports/invalid_parameters",
    )
    return draw_parameters(search_spaces, n_trials, seed)


def propose_next_trials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_proposals: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Propose hyperparameters for each study's next trials by sampling near its higher-scoring logged trials.

    Writes the reports ``invalid_parameters`` and ``studies_without_space``.
    """
    trial_log = read_table(spark, data_dir, "tuning_trials")
    search_spaces = read_table(spark, data_dir, "search_spaces")
    folder = f"{resolve_output_folder(spark, output_dir)}/reports"
    unmatched_studies = (
        trial_log.select(SERIES_KEYS)
        .distinct()
        .join(valid_parameters(search_spaces), "model_name", "left_anti")
    )
    overwrite_table(invalid_parameters(search_spaces), f"{folder}/invalid_parameters")
    overwrite_table(unmatched_studies, f"{folder}/studies_without_space")
    return propose_trials(trial_log, search_spaces, n_proposals, seed)


def replay_successive_halving(
    spark: SparkSession, data_dir: str, *, n_rungs: int = 5, factor: int = 2
) -> DataFrame:
    """Replay successive halving on logged scores to determine which trials are promoted at each rung."""
    return trials.replay_halving(
        read_table(spark, data_dir, "tuning_trials"), n_rungs, factor
    )


def record_improving_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each logged trial that improved on its study's running best score, numbered per model and encoding.

    A late-arriving trial can displace subsequent ones, so the ``improving_runs`` table is fully overwritten.
    """
    improving_trials = trials.find_improving_trials(
        read_table(spark, data_dir, "tuning_trials")
    )
    return overwrite_table(
        improving_trials, f"{resolve_output_folder(spark, output_dir)}/improving_runs"
    )


def best_trial_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial for each study and metric, with the hyperparameters needed to retrain."""
    return trials.best_trials(
        read_table(spark, data_dir, "tuning_trials"),
        ["model_name", "encoding_name", "params"],
    )


def trace_study_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's running best score by trial, to assess whether the search has converged."""
    return study_analysis.study_history(read_table(spark, data_dir, "tuning_trials"))


def study_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of a study's trials that match or beat each score, to compare search spaces."""
    return study_analysis.score_distribution(
        read_table(spark, data_dir, "tuning_trials")
    )


def slice_scores_by_parameter(
    spark: SparkSession, data_dir: str, *, n_slices: int = 5
) -> DataFrame:
    """Compute each study's mean and best score per parameter slice, to narrow the next search."""
    return study_analysis.parameter_slices(
        read_table(spark, data_dir, "tuning_trials"), n_slices
    ).drop("mean_square")


def rank_parameter_importance(
    spark: SparkSession, data_dir: str, *, n_slices: int = 5
) -> DataFrame:
    """Rank each study's hyperparameters by their effect on the score."""
    slices = study_analysis.parameter_slices(
        read_table(spark, data_dir, "tuning_trials"), n_slices
    )
    return study_analysis.parameter_importance(slices)


def slice_scores_by_parameter_pair(
    spark: SparkSession, data_dir: str, *, n_slices: int = 5
) -> DataFrame:
    """Aggregate each study's scores over every pair of hyperparameters, to identify interactions."""
    return study_analysis.parameter_pair_slices(
        read_table(spark, data_dir, "tuning_trials"), n_slices
    )


def trace_scores_by_rung(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each study's early-rung scores predict its final scores, to assess whether pruning is safe."""
    return study_analysis.scores_by_rung(read_table(spark, data_dir, "tuning_trials"))
