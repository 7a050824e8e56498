"""Ensemble voting over a log of fold model votes that may contain late, duplicate or updated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.scores import (
    COMPARED_DECIMALS,
    HARD_VOTE_QUORUM,
    predicted_class,
)


def get_latest_votes(vote_log: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the latest vote per group and fold, breaking ties by higher probability. Supports streaming input."""
    latest_probability = F.max(F.struct("scored_at", "probability"))["probability"]
    return (
        vote_log.filter(F.isnotnull("probability"))
        .groupBy(*group_cols, "fold")
        .agg(latest_probability.alias("probability"))
    )


def aggregate_votes(
    votes: DataFrame, group_cols: Sequence[str], quorum: int = HARD_VOTE_QUORUM
) -> DataFrame:
    """Compute each group's hard vote (fixed ``quorum``), strict majority vote and soft vote (mean probability)."""
    n_votes = F.count("*")
    yes_votes = F.count_if(predicted_class())
    mean_probability = F.avg("probability")
    return votes.groupBy(*group_cols).agg(
        n_votes.cast("int").alias("n_votes"),
        yes_votes.cast("int").alias("yes_votes"),
        (yes_votes >= quorum).alias("hard_vote"),
        (2 * yes_votes > n_votes).alias("majority_vote"),
        mean_probability.alias("mean_probability"),
        predicted_class(F.round(mean_probability, COMPARED_DECIMALS)).alias(
            "soft_vote"
        ),
    )
