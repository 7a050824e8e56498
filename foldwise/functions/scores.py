"""Expressions for converting probabilities to classes and votes, and for aggregating fold scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.checks import require_one_of

DECISION_THRESHOLD = 0.5
# Votes required for a positive hard vote, chosen so that a 5:5 tie among ten fold models is positive.
HARD_VOTE_QUORUM = 5
# Means are compared at this precision because further digits depend on summation order.
COMPARED_DECIMALS = 9

MAXIMIZE = "max"
MINIMIZE = "min"


def predicted_class(probability: Column | str = "probability") -> Column:
    """Predict true above the decision threshold; exactly 0.5 is false."""
    return (
        F.col(probability) if isinstance(probability, str) else probability
    ) > DECISION_THRESHOLD


def outcome(predicted: Column, actual: Column) -> Column:
    """Label a prediction as TP, FP, TN or FN."""
    return F.concat(
        F.when(predicted == actual, "T").otherwise("F"),
        F.when(predicted, "P").otherwise("N"),
    )


def conservative_score(score: Column | str, direction: str) -> Column:
    """Aggregate per-fold scores by taking the worse of their mean and median."""
    require_one_of("direction", direction, (MAXIMIZE, MINIMIZE))
    return (F.least if direction == MAXIMIZE else F.greatest)(
        F.avg(score), F.median(score)
    )


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    initial = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n"))
    return F.aggregate(
        values,
        initial,
        lambda acc, value: F.struct(
            (acc.total + value).alias("total"), (acc.n + 1).alias("n")
        ),
        lambda acc: F.try_divide(acc.total, acc.n),
    )


def vote_columns(
    probabilities: Column, quorum: int | None = HARD_VOTE_QUORUM
) -> list[Column]:
    """Build hard and soft votes from per-model probabilities. A ``quorum`` of None means a strict majority."""
    votes = F.array_size(
        F.filter(probabilities, lambda probability: predicted_class(probability))
    )
    hard_vote = (
        2 * votes > F.array_size(probabilities) if quorum is None else votes >= quorum
    )
    mean = array_mean(probabilities)
    return [
        votes.alias("votes"),
        hard_vote.alias("hard_vote"),
        mean.alias("mean_probability"),
        predicted_class(mean).alias("soft_vote"),
    ]
