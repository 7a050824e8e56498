"""Jobs that impute missing values using rules, medians, means and modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.cells import clip_lower, overwrite_where
from foldwise.operators.fills import (
    FoldMeanImputer,
    fill_nulls,
    fill_placeholders,
    list_fills,
    mark_nulls,
)
from foldwise.operators.modes import impute_by_modes
from foldwise.operators.quantiles import approximate_medians, exact_medians
from foldwise.passengers import rules
from foldwise.passengers.columns import (
    CATEGORICAL_COLUMNS,
    EXPENSE_COLUMNS,
    GROUP,
    KEY,
    LABEL,
    CONTINUOUS_COLUMNS,
    NUMERIC_COLUMNS,
)
from foldwise.sources.pairs import TrainTestPair, read_passengers
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import resolve_output_folder, overwrite_table


def impute_by_rules(
    spark: SparkSession, data_dir: str, *, keep_known: bool = False
) -> DataFrame:
    """Impute nulls using domain rules on cryo sleep, age, cabin deck, travel group and spending.

    Unless ``keep_known`` is set, the rules also correct non-null values and drop passengers without a group.
    """
    return (
        read_passengers(spark, data_dir)
        .map(lambda df: rules.apply_rules(df, keep_known))
        .stacked()
    )


def fill_from_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null home planets and cabin sides with the travel group's mode, and flag the imputed cells."""

    def impute(passengers: DataFrame) -> DataFrame:
        flags = {f"{name}_filled": name for name in rules.SHARED_IN_GROUP}
        selected_df = passengers.select(KEY, GROUP, *rules.SHARED_IN_GROUP)
        flagged_df = selected_df.withColumns(
            {flag: F.isnull(name) for flag, name in flags.items()}
        )
        imputed_df = rules.agree_with_group(flagged_df, keep_known=True)
        return imputed_df.withColumns(
            {flag: F.col(flag) & F.isnotnull(name) for flag, name in flags.items()}
        )

    return read_passengers(spark, data_dir).map(impute).stacked()


def fill_placeholders_and_medians(
    spark: SparkSession, data_dir: str, *, train_medians: bool = False
) -> DataFrame:
    """Fill nulls with placeholders and exact medians, then clip negative expenses to 0.

    Each split uses its own medians. If ``train_medians`` is set, both use the train medians.
    """
    pair = read_passengers(spark, data_dir)
    shared_medians = (
        exact_medians(pair.train, CONTINUOUS_COLUMNS) if train_medians else None
    )

    def impute(passengers: DataFrame) -> DataFrame:
        imputed_df = fill_nulls(
            passengers, shared_medians or exact_medians(passengers, CONTINUOUS_COLUMNS)
        )
        return rules.clip_expenses(fill_placeholders(imputed_df, CATEGORICAL_COLUMNS))

    return (
        pair.map(impute)
        .stacked()
        .select("split", KEY, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, LABEL)
    )


def fill_with_approximate_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute continuous columns in both splits with approximate train medians computed in a single scan.

    Writes the train/test pair to ``filled_by_medians`` and returns the imputed cells.
    """
    pair = read_passengers(spark, data_dir)
    medians = approximate_medians(pair.train, CONTINUOUS_COLUMNS)
    imputed_pair = pair.map(
        lambda df: fill_nulls(mark_nulls(df, CONTINUOUS_COLUMNS), medians)
    )
    return _write_and_list_fills(
        imputed_pair, f"{resolve_output_folder(spark, output_dir)}/filled_by_medians"
    )


def impute_by_fold_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute continuous columns with five fold models, each using train means by home planet and cryo sleep.

    Writes the train/test pair to ``filled_by_fold_means`` and returns the imputed cells. Negative imputed
    expenses are clipped to 0.
    """
    pair = read_passengers(spark, data_dir)
    imputer = FoldMeanImputer.fit(
        pair.train, KEY, CONTINUOUS_COLUMNS, segment=["home_planet", "cryo_sleep"]
    )
    clip_exprs = {
        name: overwrite_where(name, F.col("was_null")[name], clip_lower(F.col(name)))
        for name in EXPENSE_COLUMNS
    }
    imputed_pair = pair.map(
        lambda df: imputer.transform(mark_nulls(df, CONTINUOUS_COLUMNS)).withColumns(
            clip_exprs
        )
    )
    return _write_and_list_fills(
        imputed_pair, f"{resolve_output_folder(spark, output_dir)}/filled_by_fold_means"
    )


def _write_and_list_fills(imputed_pair: TrainTestPair, folder: str) -> DataFrame:
    imputed_pair.map(lambda df: df.drop("was_null")).write(folder)
    return list_fills(
        imputed_pair.stacked(),
        ["split", KEY],
        lambda name: [F.col(name).alias("filled_value")],
    )


def impute_iteratively_by_modes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_rounds: int = 5,
) -> DataFrame:
    """Iteratively impute each categorical train column with its mode, grouped by the other categorical columns.

    Returns the imputed cells and writes the fraction changed in each round to ``reports/mode_changes``.
    """
    result = impute_by_modes(
        read_table(spark, data_dir, "passengers_train"),
        KEY,
        CATEGORICAL_COLUMNS,
        n_rounds,
    )
    overwrite_table(
        result.changes,
        f"{resolve_output_folder(spark, output_dir)}/reports/mode_changes",
    )
    return result.fills
