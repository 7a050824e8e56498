"""Categorical feature encoding jobs.

Each job saves its fitted state so that an encoder's ``load`` can restore it: to ``encoders/<name>``, or to
``encoder`` alongside the train/test pair if the job writes one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.cells import quoted_col, text_or_placeholder
from foldwise.operators.encoders import (
    CategoryIndexer,
    Encoder,
    MixedEncoder,
    OneHotEncoder,
    fit_fold_maps,
    make_encoder,
)
from foldwise.operators.folds import with_nested_folds
from foldwise.passengers.columns import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    GROUP,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
)
from foldwise.passengers.features import MIXED, MIXED_ENCODERS, engineer
from foldwise.sources.pairs import TrainTestPair, read_passengers
from foldwise.sources.tables import read_table, create_small_dataframe
from foldwise.sources.workspace import resolve_output_folder, overwrite_table

# Contrast vectors grow with the number of levels, so they only suit low-cardinality features.
CONTRAST_COLUMNS = ("home_planet", "cabin_deck")
VALIDATED_FORMULAS = ("weight_of_evidence", "m_estimate", "prior_smoothed_mean")


def _read_features(spark: SparkSession, data_dir: str) -> TrainTestPair:
    return read_passengers(spark, data_dir).map(lambda df: df.drop(GROUP, "id_num"))


def _fit(
    name: str, columns: Sequence[str], train: DataFrame, output_dir: str | None
) -> Encoder:
    folder = resolve_output_folder(train.sparkSession, output_dir)
    return make_encoder(name, columns, KEY, LABEL).fit(
        train, f"{folder}/encoders/{name}"
    )


def _encode_test(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    pair = read_passengers(spark, data_dir)
    return _fit(name, CATEGORICAL_COLUMNS, pair.train, output_dir).transform(
        pair.test.select(KEY, *CATEGORICAL_COLUMNS)
    )


def _encode_train_and_test(
    name: str,
    columns: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    pair = read_passengers(spark, data_dir)
    return _fit(name, columns, pair.train, output_dir).transform(
        pair.stacked().select("split", KEY, *columns)
    )


def encode_weight_of_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the test categories with their weight of evidence in the training set."""
    return _encode_test("weight_of_evidence", spark, data_dir, output_dir)


def encode_smoothed_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the test categories, smoothing toward the global mean based on category size."""
    return _encode_test("smoothed_target", spark, data_dir, output_dir)


def encode_m_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the test categories with an m-estimate (m = 1), using the global mean as the prior."""
    return _encode_test("m_estimate", spark, data_dir, output_dir)


def encode_category_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the test categories by their plain label mean, if train has them more than once."""
    return _encode_test("category_mean", spark, data_dir, output_dir)


def encode_james_stein(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the test categories with variance-based shrinkage toward the global mean."""
    return _encode_test("james_stein", spark, data_dir, output_dir)


def encode_prior_smoothed_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Target-encode the test categories with a smoothed mean, falling back to the prior for those seen once."""
    return _encode_test("prior_smoothed_mean", spark, data_dir, output_dir)


def encode_ordinal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the train and test categories in order of first appearance in the training set."""
    return _encode_train_and_test(
        "ordinal", CATEGORICAL_COLUMNS, spark, data_dir, output_dir
    )


def encode_sum_contrast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode planet and deck as contrasts of each level with the mean of all levels."""
    return _encode_train_and_test(
        "sum_contrast", CONTRAST_COLUMNS, spark, data_dir, output_dir
    )


def encode_helmert_contrast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode planet and deck as contrasts of each level with all previous levels."""
    return _encode_train_and_test(
        "helmert_contrast", CONTRAST_COLUMNS, spark, data_dir, output_dir
    )


def encode_backward_difference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode planet and deck as contrasts of each level with the previous level."""
    return _encode_train_and_test(
        "backward_difference", CONTRAST_COLUMNS, spark, data_dir, output_dir
    )


def build_category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the sorted dictionary of each categorical feature, with codes and frequencies."""
    train = read_table(spark, data_dir, "passengers_train")
    path = f"{resolve_output_folder(spark, output_dir)}/encoders/index"
    return CategoryIndexer(CATEGORICAL_COLUMNS, KEY).fit(train, path).table.entries


def index_categorical_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the train and test categories with their codes from the training set's dictionary.

    Writes each feature's categorical flag and cardinality to ``reports/feature_levels``.
    """
    folder = resolve_output_folder(spark, output_dir)
    pair = read_passengers(spark, data_dir)
    indexer = _fit("index", CATEGORICAL_COLUMNS, pair.train, folder)
    indexed = indexer.transform(
        pair.stacked().select(
            "split", KEY, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, LABEL
        )
    )
    levels = [
        (
            name,
            name in CATEGORICAL_COLUMNS,
            indexed.schema[name].metadata.get("n_levels"),
        )
        for name in FEATURES
    ]
    report = create_small_dataframe(
        spark, levels, "column_name string, categorical boolean, n_levels bigint"
    )
    overwrite_table(report, f"{folder}/reports/feature_levels")
    return indexed


def encode_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categories into the same named indicator columns for train and test.

    Writes the pair to ``encoded/one_hot`` and returns the names of each passenger's active indicators.
    """
    pair = _read_features(spark, data_dir)
    encoder = OneHotEncoder(CATEGORICAL_COLUMNS, KEY)
    encode_pair(pair, resolve_output_folder(spark, output_dir), encoder, "one_hot")
    active_indicators = encoder.hot_names(
        pair.stacked().select("split", KEY, *CATEGORICAL_COLUMNS)
    )
    return active_indicators.withColumn("n_columns", F.lit(encoder.n_indicators))


def encode_single_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one m-estimate encoder per fold, then encode train out of fold and test with the average across folds.

    Writes the pair to ``encoded/m_estimate_single``.
    """
    folder = resolve_output_folder(spark, output_dir)
    encoder = make_encoder(
        "m_estimate", CATEGORICAL_COLUMNS, KEY, LABEL, validation="single"
    )
    return (
        encode_pair(
            _read_features(spark, data_dir), folder, encoder, "m_estimate_single"
        )
        .stacked()
        .drop(*NUMERIC_COLUMNS)
    )


def encode_all_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoder: str = "weight_of_evidence",
) -> DataFrame:
    """Encode all categorical columns with one encoder, using double validation if it is supervised.

    Writes the pair to ``encoded/<encoder>``, leaving the output of other encoders unchanged.
    """
    selected_encoder = make_encoder(
        encoder, CATEGORICAL_COLUMNS, KEY, LABEL, validation="double"
    )
    return encode_pair(
        _read_features(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        selected_encoder,
        encoder,
    ).stacked()


def encode_mixed_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoders: Mapping[str, Sequence[str]] = MIXED_ENCODERS,
) -> DataFrame:
    """Encode the engineered features using an encoder-to-columns mapping, and write them to ``encoded/Mixed``."""
    engineered = read_passengers(spark, data_dir).map(engineer)
    return (
        encode_mixed(engineered, resolve_output_folder(spark, output_dir), encoders)
        .stacked()
        .drop("outer_fold")
    )


def fit_double_validation_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three target encoders together with double validation, and write them to ``encoders/double_validation``.

    The table has one row per feature, category and outer fold, ready to be joined to that fold's rows.
    """
    train_with_folds = with_nested_folds(
        read_table(spark, data_dir, "passengers_train"), KEY, LABEL
    )
    fold_maps = fit_fold_maps(
        train_with_folds,
        CATEGORICAL_COLUMNS,
        LABEL,
        VALIDATED_FORMULAS,
        read=text_or_placeholder,
    )
    fold_encodings = F.posexplode(F.arrays_zip(*VALIDATED_FORMULAS)).alias(
        "outer_fold", "values"
    )
    exploded = fold_maps.filter(F.isnotnull("column_name")).select(
        "column_name", "category", fold_encodings
    )
    path = f"{resolve_output_folder(spark, output_dir)}/encoders/double_validation"
    return overwrite_table(
        exploded.select("column_name", "category", "outer_fold", "values.*"), path
    )


def encode_mixed(
    engineered: TrainTestPair,
    folder: str,
    encoders: Mapping[str, Sequence[str]] = MIXED_ENCODERS,
) -> TrainTestPair:
    """Run the encoding stage on any train/test pair with engineered features; see ``encode_mixed_columns``."""
    return encode_pair(engineered, folder, MixedEncoder(encoders, KEY, LABEL), MIXED)


def encode_pair(
    pair: TrainTestPair,
    folder: str,
    encoder: Encoder,
    name: str,
    parent: str = "encoded",
) -> TrainTestPair:
    """Fit ``encoder`` on the training set, and write it and the encoded pair to ``<parent>/<name>``.

    The output column order is: key, outer fold (if present), encoded columns, passthrough columns.
    """
    passthrough_cols = [
        column for column in pair.train.columns if column not in (KEY, *encoder.columns)
    ]
    leading_cols = [KEY, "outer_fold", *encoder.columns]

    def reorder_columns(df: DataFrame) -> DataFrame:
        added_cols = [
            column
            for column in df.columns
            if column not in leading_cols + passthrough_cols
        ]
        return df.select(
            [
                quoted_col(column)
                for column in leading_cols + added_cols + passthrough_cols
                if column in df.columns
            ]
        )

    train = encoder.fit_transform(pair.train, f"{folder}/{parent}/{name}/encoder")
    return (
        TrainTestPair(train, encoder.transform(pair.test))
        .map(reorder_columns)
        .write(f"{folder}/{parent}/{name}")
    )
