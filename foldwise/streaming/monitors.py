"""Streaming jobs that monitor the logs of running training and tuning jobs.

They use the same aggregate expressions as the batch jobs, so their final results match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.scores import HARD_VOTE_QUORUM
from foldwise.operators.metrics import (
    OUTCOMES,
    count_metrics,
    outcome_counts,
    to_class_counts,
)
from foldwise.operators.trials import STUDY_METRIC_KEYS, best_trial_struct, trial_counts
from foldwise.operators.voting import get_latest_votes, aggregate_votes
from foldwise.passengers.columns import LABEL
from foldwise.passengers.logs import RUN_FOLD_KEYS, RUN_ROW_KEYS
from foldwise.sources.batch_tables import KeyedTable
from foldwise.sources.workspace import resolve_output_folder
from foldwise.streaming.runner import (
    Pace,
    MergeableAggregates,
    run_stream,
    read_table_stream,
    aggregate_deduplicated_stream,
)

# The vote tables grow with the number of passengers, so keep full rewrites infrequent.
_BATCHES_PER_MERGE = 256


def stream_fold_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each fold's confusion matrix in ``streams/fold_confusion`` and return it with the accuracy."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/fold_confusion"
    class_counts = to_class_counts(
        read_table_stream(spark, data_dir, "fold_predictions", pace).dropna(
            subset="probability"
        ),
        LABEL,
    )
    aggregates = MergeableAggregates(
        sums=outcome_counts(), maxima=[F.max("scored_at").alias("last_scored_at")]
    )
    counts = aggregate_deduplicated_stream(
        class_counts, RUN_ROW_KEYS, RUN_FOLD_KEYS, aggregates, folder, pace
    )
    return counts.select(
        *RUN_FOLD_KEYS,
        *OUTCOMES,
        count_metrics()["accuracy"].alias("accuracy"),
        "last_scored_at",
    )


def stream_best_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the best trial per study and metric in ``streams/best_trials``."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/best_trials"
    trials = read_table_stream(spark, data_dir, "tuning_trials", pace).select(
        *STUDY_METRIC_KEYS, "trial_id", "score", "finished_at"
    )
    aggregates = MergeableAggregates(
        sums=trial_counts(), minima=[best_trial_struct().alias("best")]
    )
    study_summaries = aggregate_deduplicated_stream(
        trials, ["trial_id"], STUDY_METRIC_KEYS, aggregates, folder, pace
    )
    best_trial_columns = {
        "best_trial_id": F.col("best.trial_id"),
        "best_score": F.col("best.score"),
    }
    return study_summaries.withColumns(best_trial_columns).drop("best")


def stream_vote_tally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quorum: int = HARD_VOTE_QUORUM,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each passenger's hard and soft vote in ``streams/votes/tally``.

    Each fold's latest vote is stored in ``streams/votes/standing``. A micro-batch recomputes the tally only for
    passengers with new votes, and reads only the buckets that contain them.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/votes"
    votes = get_latest_votes(
        read_table_stream(spark, data_dir, "fold_votes", pace), RUN_ROW_KEYS
    )
    votes_table = KeyedTable(
        spark,
        f"{folder}/standing",
        votes.schema,
        [*RUN_ROW_KEYS, "fold"],
        _BATCHES_PER_MERGE,
        bucket_by=RUN_ROW_KEYS,
    )

    def count_votes(passenger_votes: DataFrame) -> DataFrame:
        return aggregate_votes(passenger_votes, RUN_ROW_KEYS, quorum).drop(
            "majority_vote"
        )

    tally_table = KeyedTable(
        spark,
        f"{folder}/tally",
        count_votes(votes_table.read()).schema,
        RUN_ROW_KEYS,
        _BATCHES_PER_MERGE,
    )

    def upsert_batch(updated_votes: DataFrame, batch_id: int) -> None:
        votes_table.upsert(updated_votes, batch_id)
        tally_table.upsert(
            count_votes(votes_table.read_matching(updated_votes.select(RUN_ROW_KEYS))),
            batch_id,
        )

    run_stream(votes, upsert_batch, folder, pace, mode="update")
    return tally_table.read()
