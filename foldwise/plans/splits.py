"""Jobs that split the training data into folds, a holdout set or nested samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.seeded import DEFAULT_SEED
from foldwise.operators import folds
from foldwise.passengers.columns import KEY, LABEL
from foldwise.session import map_concurrently
from foldwise.sources.tables import read_table


def _read_train(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers_train").select(KEY, *columns)


def contiguous_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5
) -> DataFrame:
    """Assign rows to contiguous, equal-sized folds in key order."""
    return folds.with_contiguous_folds(_read_train(spark, data_dir), KEY, n_folds)


def shuffled_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign rows to reproducible random folds of equal size."""
    return folds.with_shuffled_folds(_read_train(spark, data_dir), KEY, n_folds, seed)


def stable_folds_approx(
    spark: SparkSession, data_dir: str, *, n_folds: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign rows to roughly equal folds by key hash, so assignments are stable when rows are added or removed."""
    return _read_train(spark, data_dir).withColumn(
        "fold", folds.hash_fold(KEY, n_folds, seed)
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5
) -> DataFrame:
    """Assign two sets of unshuffled folds: one stratified by label, and one by destination where it is non-null."""

    def stratify_by(column: str) -> DataFrame:
        non_null_df = _read_train(spark, data_dir, column).dropna()
        return folds.with_stratified_folds(non_null_df, KEY, column, n_folds).drop(
            column
        )

    label_folds, destination_folds = map_concurrently(
        spark, stratify_by, [LABEL, "destination"]
    )
    return label_folds.toDF(KEY, "label_fold").join(
        destination_folds.toDF(KEY, "destination_fold"), KEY, "left"
    )


def stratified_shuffled_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign rows to reproducible random folds, stratified by label."""
    return folds.with_stratified_shuffled_folds(
        _read_train(spark, data_dir, LABEL), KEY, LABEL, n_folds, seed
    )


def stratified_holdout(
    spark: SparkSession, data_dir: str, *, share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out a reproducible fraction of the rows for validation, stratified by label."""
    return folds.with_holdout(
        _read_train(spark, data_dir, LABEL), KEY, LABEL, share, seed
    )


def stratified_sample_ladder(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rungs: int = 5,
    factor: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw nested, label-stratified samples of increasing size for pruning low-scoring trials early."""
    return folds.with_nested_samples(
        _read_train(spark, data_dir, LABEL), KEY, LABEL, n_rungs, factor, seed
    )
