"""Streaming jobs that preprocess, score and aggregate incoming passenger records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.cells import text_or_placeholder
from foldwise.functions.label_statistics import LabelCounts, m_estimate
from foldwise.functions.scores import HARD_VOTE_QUORUM
from foldwise.operators.encoders import LabelEncoder
from foldwise.operators.reshape import unpivot_columns
from foldwise.passengers import rules
from foldwise.passengers.columns import CATEGORICAL_COLUMNS, KEY, LABEL
from foldwise.passengers.features import SPENDING_TOTALS, engineer
from foldwise.passengers.saved_trees import load_saved_trees, predict_with_saved_trees
from foldwise.sources.stages import StageChain
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import resolve_output_folder, overwrite_table
from foldwise.streaming.runner import (
    Pace,
    append_stream,
    read_table_stream,
    upsert_stream,
)

ENCODED_ON_ARRIVAL = ("destination", "cabin_deck")


def stream_prepare_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Impute, engineer and encode features for incoming test passengers, appending to ``streams/prepared/rows``.

    Only row-level rules apply. The encoder is fitted on the training set before the first run
    and persisted, so that encodings stay consistent across restarts.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/prepared"
    encoder = LabelEncoder("prior_smoothed_mean", ENCODED_ON_ARRIVAL, KEY, LABEL)
    chain = StageChain(spark, folder, input_paths=[])
    chain.run(
        "encoder",
        None,
        lambda: encoder.fit(
            read_table(spark, data_dir, "passengers_train"), f"{folder}/encoder"
        ),
    )
    encoder.load(spark, f"{folder}/encoder")

    def prepare_features(passengers_df: DataFrame) -> DataFrame:
        encoded_cols = (
            F.col(name).alias(f"{name}_code") for name in ENCODED_ON_ARRIVAL
        )
        return (
            passengers_df.transform(rules.fill_idle_expenses)
            .transform(rules.fill_planet_from_deck)
            .transform(rules.clip_expenses)
            .transform(engineer)
            .transform(encoder.transform)
            .select(KEY, "home_planet", "age_group", *SPENDING_TOTALS, *encoded_cols)
        )

    return append_stream(
        read_table_stream(spark, data_dir, "passengers_test", pace),
        prepare_features,
        f"{folder}/rows",
        pace,
    )


def stream_score_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quorum: int | None = HARD_VOTE_QUORUM,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming test passengers with the saved fold models, appending to ``streams/predictions``."""
    folder = resolve_output_folder(spark, output_dir)
    ensemble = load_saved_trees(spark, data_dir)
    overwrite_table(ensemble.ignored, f"{folder}/reports/ignored_trees")
    passengers_df = read_table_stream(spark, data_dir, "passengers_test", pace)
    return append_stream(
        passengers_df,
        lambda df: predict_with_saved_trees(df, ensemble, quorum),
        f"{folder}/streams/predictions",
        pace,
    )


def stream_refresh_encoder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain per-category counts for m-estimate encoding in ``streams/encoder`` as labelled passengers arrive.

    Each micro-batch upserts only the categories it contains. It also changes the global label prior, which
    affects every estimate, so the estimates are computed at read time.
    """
    keys = ["column_name", "category"]
    passengers_df = read_table_stream(spark, data_dir, "passengers_train", pace)
    unpivoted_df = unpivot_columns(
        passengers_df,
        CATEGORICAL_COLUMNS,
        text_or_placeholder,
        "category",
        keep=[LABEL],
    )
    counts_df = unpivoted_df.groupBy(keys).agg(
        F.count("*").alias("n_rows"), F.count_if(LABEL).alias("n_transported")
    )
    stats_df = upsert_stream(
        counts_df,
        keys,
        f"{resolve_output_folder(spark, output_dir)}/streams/encoder",
        pace,
    )
    first_feature_df = stats_df.filter(F.col("column_name") == CATEGORICAL_COLUMNS[0])
    totals = (
        F.lit(total or 0)
        for total in first_feature_df.agg(
            F.sum("n_rows"), F.sum("n_transported")
        ).first()
    )
    return stats_df.withColumn(
        "m_estimate",
        m_estimate(LabelCounts(F.col("n_rows"), F.col("n_transported"), *totals)),
    )
