"""Successive halving: prune most trials on small samples and train only the best on the full dataset."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_integer
from foldwise.functions.scores import MAXIMIZE
from foldwise.learning.binning import Binning
from foldwise.learning.cross_validation import score_merged_rows
from foldwise.learning.fold_models import FoldModels
from foldwise.learning.runs import RunStore, TrainedOn
from foldwise.learning.search import Search
from foldwise.learning.study import run_study
from foldwise.learning.training_set import FoldedTable, TrainingSet
from foldwise.operators.folds import (
    FIT,
    get_rung_sample_sizes,
    with_holdout,
    with_nested_samples,
)
from foldwise.session import map_concurrently, run_concurrently
from foldwise.sources.tables import create_small_dataframe
from foldwise.sources.workspace import materialize

log = logging.getLogger(__name__)

_RUNGS_SCHEMA = "trial int, rung int, params string, n_samples bigint, n_validation bigint, score double, promoted boolean"


@dataclass(frozen=True)
class HalvingResult:
    """One row per evaluated (trial, rung) pair, and the ``run_study`` results for trials that passed the last rung."""

    rungs: DataFrame
    finalists: DataFrame


def run_halving(
    table: FoldedTable,
    search: Search,
    store: RunStore,
    trained_on: TrainedOn,
    n_rungs: int = 5,
    factor: int = 2,
) -> HalvingResult:
    """Fit trials on nested samples of increasing size, promoting the top ``1 / factor`` at each rung.

    Every rung is scored on the same stratified 20% holdout, which no rung is trained on. The remaining
    trials are cross-validated on all rows, and each new best trial is recorded with its models.
    """
    require_integer("reduction factor", factor, at_least=2)
    spark = table.rows.sparkSession
    learners, (rung_data, sample_sizes) = run_concurrently(
        spark,
        lambda: search.draw(spark),
        lambda: assign_rung_folds(table, search, n_rungs, factor),
    )
    params = [json.dumps(learner.settings) for learner in learners]
    sign = -1 if search.direction == MAXIMIZE else 1
    validation_set = rung_data.for_folds([0])

    def rank_trials(scores: Mapping[int, float]) -> list[int]:
        return sorted(scores, key=lambda trial: (sign * scores[trial], trial))

    def score_rung(rung: int, trials: Sequence[int]) -> dict[int, float]:
        folds = range(1, rung + 2)
        sample = rung_data.for_folds(folds) if len(trials) > 1 else rung_data

        def score_trial(trial: int) -> float:
            model = FoldModels.fit_on(sample, learners[trial], [folds], search.seed)
            return score_merged_rows(
                model, validation_set, [search.objective]
            ).final_score(search.objective)

        return dict(zip(trials, map_concurrently(spark, score_trial, trials)))

    rung_rows, active_trials = [], list(range(search.n_trials))
    for rung, size in enumerate(sample_sizes):
        scores = score_rung(rung, active_trials)
        active_trials = rank_trials(scores)[: math.ceil(len(scores) / factor)]
        for trial, score in scores.items():
            rung_rows.append(
                (
                    trial,
                    rung,
                    params[trial],
                    size,
                    rung_data.rows_by_fold[0],
                    score,
                    trial in active_trials,
                )
            )

    study_df = run_study(
        table,
        search,
        store,
        trained_on,
        {trial: learners[trial] for trial in active_trials},
    )
    best = study_df.filter("is_best").orderBy(F.desc("trial")).first()
    log.info(
        "Trial %d is the best, with %s %.4f, and is recorded as %s",
        best.trial,
        search.objective,
        best.score,
        best.run_name,
    )
    return HalvingResult(
        create_small_dataframe(spark, rung_rows, _RUNGS_SCHEMA),
        study_df.withColumn("is_best", F.col("trial") == best.trial),
    )


def assign_rung_folds(
    table: FoldedTable, search: Search, n_rungs: int, factor: int
) -> tuple[TrainingSet, list[int]]:
    """Assign the holdout to fold 0 and the rows added at rung r to fold r + 1; also return the sample sizes."""
    key, label = table.key, table.label
    split_df = materialize(
        with_holdout(table.rows.drop("fold"), key, label, seed=search.seed)
    )
    train_df = split_df.filter(F.col("subset") == FIT)
    sample_sizes = get_rung_sample_sizes(train_df.count(), n_rungs, factor)
    if not sample_sizes[0]:
        raise ValueError(
            f"There are too few rows for {n_rungs} samples that grow by a factor of {factor}"
        )
    sampled_df = with_nested_samples(
        train_df, key, label, n_rungs, factor, search.seed
    ).filter(F.isnotnull("first_rung"))
    rung_folds_df = sampled_df.withColumn("fold", F.col("first_rung") + 1).drop(
        "first_rung"
    )
    all_folds_df = rung_folds_df.unionByName(
        split_df.filter(F.col("subset") != FIT).withColumn("fold", F.lit(0))
    )
    binning = Binning.fit(train_df, table.features, search.max_bins)
    return TrainingSet.build(all_folds_df, label, binning, n_rungs + 1), sample_sizes
