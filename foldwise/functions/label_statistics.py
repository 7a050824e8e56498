"""Target encoding formulas based on per-category label counts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.cells import safe_divide

# Category size at which the smoothed target weights the mean by 0.5; the width controls the sigmoid's slope.
SIGMOID_MIDPOINT = 20
SIGMOID_WIDTH = 10


@dataclass(frozen=True)
class LabelCounts:
    """Row and positive-label counts for one category and for the encoder's full training data."""

    rows: Column
    positives: Column
    all_rows: Column
    all_positives: Column

    @property
    def prior(self) -> Column:
        return safe_divide(self.all_positives, self.all_rows, undefined=0.5)

    @property
    def mean(self) -> Column:
        return F.coalesce(F.try_divide(self.positives, self.rows), self.prior)


def weight_of_evidence(counts: LabelCounts) -> Column:
    """Return the log ratio of the category's shares of positives and negatives, or 0 for fewer than two rows."""
    positive_share = (counts.positives + 1) / (counts.all_positives + 2)
    negative_share = (counts.rows - counts.positives + 1) / (
        counts.all_rows - counts.all_positives + 2
    )
    return F.when(counts.rows >= 2, F.log(positive_share / negative_share)).otherwise(
        0.0
    )


def smoothed_target(counts: LabelCounts) -> Column:
    """Blend the label mean with the prior, weighted by a sigmoid of the category size (Micci-Barreca 2001)."""
    weight = 1 / (1 + F.exp((SIGMOID_MIDPOINT - counts.rows) / SIGMOID_WIDTH))
    return counts.prior * (1 - weight) + counts.mean * weight


def m_estimate(counts: LabelCounts) -> Column:
    """Return the label mean with the prior counted as one extra row (m = 1)."""
    return (counts.positives + counts.prior) / (counts.rows + 1)


def prior_smoothed_mean(counts: LabelCounts) -> Column:
    """Compute ordered target statistics for unlabelled rows: the m-estimate, or the prior if the count is below 2."""
    return F.when(counts.rows >= 2, m_estimate(counts)).otherwise(counts.prior)


def category_mean(counts: LabelCounts) -> Column:
    """Compute leave-one-out encoding for unlabelled rows: the label mean, or the prior if the count is below 2."""
    return F.when(counts.rows >= 2, counts.mean).otherwise(counts.prior)


def james_stein(counts: LabelCounts) -> Column:
    """Shrink the label mean towards the prior; shrinkage increases with the within-category variance."""
    category_var = _sample_variance(counts.rows, counts.positives)
    shrinkage = safe_divide(
        category_var,
        category_var + _sample_variance(counts.all_rows, counts.all_positives),
    )
    return (1 - shrinkage) * counts.mean + shrinkage * counts.prior


def _sample_variance(n_rows: Column, n_positives: Column) -> Column:
    return safe_divide(n_positives, n_rows) * safe_divide(
        n_rows - n_positives, n_rows - 1
    )


ENCODING_FORMULAS: dict[str, Callable[[LabelCounts], Column]] = {
    "weight_of_evidence": weight_of_evidence,
    "smoothed_target": smoothed_target,
    "m_estimate": m_estimate,
    "prior_smoothed_mean": prior_smoothed_mean,
    "category_mean": category_mean,
    "james_stein": james_stein,
}
