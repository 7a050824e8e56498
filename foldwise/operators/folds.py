"""Cross-validation folds, holdout splits and samples with exact sizes.

Splits are computed from each row's position in a deterministic ordering, so they depend only on the row
keys and the seed, not on storage layout or partitioning. ``key`` must name a column with unique values.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_no_column_conflicts, require_integer
from foldwise.functions.cells import integer_divide, row_sum
from foldwise.functions.seeded import DEFAULT_SEED, portable_sort_key, random_bits
from foldwise.operators.lookup import lookup_join
from foldwise.operators.running import (
    with_position,
    with_random_position,
    with_running_totals,
)
from foldwise.sources.workspace import materialize

FIT = "fit"
VALIDATION = "validation"


def get_fold_offsets(n_rows: int, n_folds: int) -> list[int]:
    """Return the start offset of each contiguous fold. The first ``n_rows % n_folds`` folds get an extra row."""
    return [
        fold * (n_rows // n_folds) + min(fold, n_rows % n_folds)
        for fold in range(n_folds)
    ]


def with_contiguous_folds(df: DataFrame, key: str, n_folds: int = 5) -> DataFrame:
    """Add ``row_no``, the row index in key order, and ``fold``, which splits the rows into contiguous ranges."""
    require_integer("number of folds", n_folds, at_least=2)
    fold = _contiguous_fold(F.col("position"), F.lit(0), F.col("group_rows"), n_folds)
    return _assign_from_position(
        with_position(df, [key]), row_no=F.col("position"), fold=fold
    )


def with_shuffled_folds(
    df: DataFrame, key: str, n_folds: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``fold``. Fold sizes differ by at most one row."""
    require_integer("number of folds", n_folds, at_least=2)
    return _assign_from_position(
        _shuffle_within_classes(df, key, None, seed),
        fold=_round_robin_fold(F.col("position"), n_folds),
    )


def hash_fold(key: str, n_folds: int = 10, seed: int = DEFAULT_SEED) -> Column:
    """Return a fold from a seeded hash of the key. This avoids a shuffle; fold sizes are approximately equal."""
    require_integer("number of folds", n_folds, at_least=2)
    return _round_robin_fold(random_bits(seed, key), n_folds)


def with_stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5
) -> DataFrame:
    """Add an unshuffled, stratified ``fold`` that preserves class proportions.

    Classes are ordered by first appearance, and a round-robin allocation of their positions determines
    how many rows of each class go to each fold. Within a class, rows then fill the folds in key order.
    """
    require_integer("number of folds", n_folds, at_least=2)
    classes_df = materialize(
        df.groupBy(label).agg(F.min(key).alias("_first"), F.count("*").alias("_rows"))
    )
    offsets_df = with_running_totals(
        classes_df, ["_first"], [], {"_rows": F.col("_rows")}
    )
    offsets_df = materialize(
        offsets_df.select(label, F.coalesce("_rows_before", F.lit(0)).alias("_start"))
    )
    indexed_df = lookup_join(
        with_position(df, [key], [label]),
        offsets_df,
        [label],
        spread_by=key,
        key_source=df,
    )
    fold = _contiguous_fold(
        F.col("position"), F.col("_start"), F.col("group_rows"), n_folds
    )
    return indexed_df.select(*df.columns, fold.alias("fold"))


def with_stratified_shuffled_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random, stratified ``fold``. Fold sizes differ by at most one row, overall and within each class."""
    require_integer("number of folds", n_folds, at_least=2)
    return _assign_from_position(
        _shuffle_within_classes(df, key, label, seed),
        fold=_round_robin_fold(F.col("position"), n_folds),
    )


def with_nested_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add stratified ``outer_fold`` and ``inner_fold`` columns, with rows balanced across all fold pairs."""
    require_integer("number of folds", n_folds, at_least=2)
    # Keep the digest as an expression to avoid shuffling it with a large table; it is recomputed for the few ties.
    sort_key = portable_sort_key(seed, key)
    normalized_hash = F.conv(F.substring(sort_key, 1, 8), 16, 10).cast(
        "bigint"
    ) / float(1 << 32)
    shuffled_df = with_random_position(
        df, [sort_key, key], normalized_hash, label, per_class=True
    )
    position = F.col("position")
    outer_fold = _round_robin_fold(position, n_folds)
    inner_fold = _round_robin_fold(integer_divide(position, n_folds), n_folds)
    return _assign_from_position(
        shuffled_df, outer_fold=outer_fold, inner_fold=inner_fold
    )


def with_holdout(
    df: DataFrame, key: str, label: str, fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``subset``, marking a stratified ``fraction`` of rows (rounded up) as validation and the rest as fit."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"The hold-out share must lie between 0 and 1, not {fraction!r}"
        )
    n_rows = df.count()
    is_holdout = in_systematic_sample(
        math.ceil(n_rows * Fraction(str(fraction))), n_rows
    )
    subset = F.when(is_holdout, VALIDATION).otherwise(FIT)
    return _assign_from_position(
        _shuffle_within_classes(df, key, label, seed), subset=subset
    )


def get_rung_sample_sizes(n_rows: int, n_rungs: int = 5, factor: int = 2) -> list[int]:
    """Return increasing sample sizes, ending at the largest power of ``factor`` not exceeding ``n_rows``."""
    require_integer("growth factor", factor, at_least=2)
    require_integer("number of rungs", n_rungs, at_least=1)
    max_size = min(n_rows, 1)
    while 0 < max_size * factor <= n_rows:
        max_size *= factor
    return [max_size // factor**exponent for exponent in reversed(range(n_rungs))]


def with_nested_samples(
    df: DataFrame,
    key: str,
    label: str,
    n_rungs: int = 5,
    factor: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``first_rung``, the index of the smallest nested stratified sample containing the row, or null."""
    n_rows = df.count()
    sizes = get_rung_sample_sizes(n_rows, n_rungs, factor)
    first_rung = F.coalesce(
        *(
            F.when(in_systematic_sample(size, n_rows), rung)
            for rung, size in enumerate(sizes)
        )
    )
    return _assign_from_position(
        _shuffle_within_classes(df, key, label, seed), first_rung=first_rung
    )


def _shuffle_within_classes(
    df: DataFrame, key: str, label: str | None, seed: int
) -> DataFrame:
    key_hash = random_bits(seed, key)
    return with_random_position(
        df, [key_hash, key], F.shiftright(key_hash, 32) / float(1 << 32) + 0.5, label
    )


def _assign_from_position(indexed_df: DataFrame, **columns: Column) -> DataFrame:
    require_no_column_conflicts(indexed_df, columns)
    return indexed_df.withColumns(columns).drop("position", "group_rows")


def _round_robin_fold(value: Column, n_folds: int) -> Column:
    return F.pmod(value, F.lit(n_folds)).cast("int")


def _contiguous_fold(
    position: Column, start: Column, size: Column, n_folds: int
) -> Column:
    """Assign contiguous folds, sized as in a round-robin allocation of ``size`` rows from offset ``start``."""

    def count_in_earlier_folds(end: Column, fold: int) -> Column:
        return integer_divide(end, n_folds) * fold + F.least(end % n_folds, F.lit(fold))

    offsets = [
        count_in_earlier_folds(start + size, i) - count_in_earlier_folds(start, i)
        for i in range(1, n_folds)
    ]
    return row_sum([(position >= offset).cast("int") for offset in offsets])


def in_systematic_sample(sample_size: int, n_rows: int) -> Column:
    """Flag exactly ``sample_size`` evenly spaced positions, sampling every contiguous range proportionally.

    A sample contains every smaller sample whose size divides its own.
    """
    if sample_size == 0:
        return F.lit(False)
    # The product overflows a 64-bit integer at a few billion rows, so fall back to decimal.
    row_number = (F.col("position") + 1).cast(
        "bigint" if sample_size * n_rows < 1 << 63 else "decimal(18, 0)"
    )
    return row_number * sample_size % n_rows < sample_size
