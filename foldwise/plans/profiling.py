"""Jobs that profile the passenger tables and compare them before and after imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.checks import infer_feature_types
from foldwise.operators import profile
from foldwise.operators.fills import fill_nulls
from foldwise.operators.quantiles import exact_medians
from foldwise.passengers import rules
from foldwise.passengers.columns import (
    CATEGORICAL_COLUMNS,
    KEY,
    CONTINUOUS_COLUMNS,
    NON_FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
)
from foldwise.sources.pairs import read_passengers
from foldwise.sources.workspace import resolve_output_folder


def list_imputable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature's type and null counts. Only features with nulls in train get imputation models."""
    pair = read_passengers(spark, data_dir)
    feature_types = infer_feature_types(pair.train, NON_FEATURE_COLUMNS)
    null_counts = pair.map_splits(
        lambda split, df: profile.count_nulls(df, feature_types).withColumnRenamed(
            "n_null", f"{split}_nulls"
        )
    )
    is_imputable = F.col("train_nulls") > 0
    return null_counts.train.join(
        null_counts.test, ["column_name", "kind"]
    ).withColumns(
        {
            "imputable": is_imputable,
            "null_only_in_test": ~is_imputable & (F.col("test_nulls") > 0),
        }
    )


def index_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null feature cell, so imputed values can later be distinguished from observed ones."""
    pair = read_passengers(spark, data_dir)
    return pair.map(
        lambda df: profile.missing_cells(
            df, KEY, infer_feature_types(df, NON_FEATURE_COLUMNS)
        )
    ).stacked()


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric feature in train and test."""
    return (
        read_passengers(spark, data_dir)
        .map(lambda df: profile.describe(df, NUMERIC_COLUMNS))
        .stacked()
    )


def describe_numeric_columns_approx(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.005
) -> DataFrame:
    """Summarise each numeric feature in a single scan, approximating quartiles to within ``rank_error``."""
    pair = read_passengers(spark, data_dir)
    return pair.map(
        lambda df: profile.describe(df, NUMERIC_COLUMNS, rank_error=rank_error)
    ).stacked()


def compare_imputation_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare age and expense statistics before and after the expense rule, median imputation and clipping.

    Writes one report per split to ``reports/imputed_numbers``.
    """
    pair = read_passengers(spark, data_dir)
    reports = pair.map(
        lambda df: profile.compare_numbers(
            df, _impute_numeric_columns(df), CONTINUOUS_COLUMNS
        )
    )
    return reports.write(
        f"{resolve_output_folder(spark, output_dir)}/reports/imputed_numbers"
    ).stacked()


def compare_imputation_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare correlations among age and expenses before and after the expense rule and median imputation.

    Writes one report per split to ``reports/imputed_correlations``.
    """
    pair = read_passengers(spark, data_dir)
    reports = pair.map(
        lambda df: profile.compare_correlations(
            df, _impute_numeric_columns(df), CONTINUOUS_COLUMNS
        )
    )
    return reports.write(
        f"{resolve_output_folder(spark, output_dir)}/reports/imputed_correlations"
    ).stacked()


def _impute_numeric_columns(passengers: DataFrame) -> DataFrame:
    zero_filled_df = rules.fill_idle_expenses(passengers)
    return rules.clip_expenses(
        fill_nulls(zero_filled_df, exact_medians(zero_filled_df, CONTINUOUS_COLUMNS))
    )


def compare_imputation_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare category counts and proportions before and after rule-based imputation.

    Writes one report per split to ``reports/imputed_categories``.
    """
    pair = read_passengers(spark, data_dir)
    reports = pair.map(
        lambda df: profile.compare_categories(
            df, rules.apply_rules(df), CATEGORICAL_COLUMNS
        )
    )
    return reports.write(
        f"{resolve_output_folder(spark, output_dir)}/reports/imputed_categories"
    ).stacked()
