"""Load the saved fold models and score passengers on their raw features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.scores import vote_columns
from foldwise.operators.symmetric_trees import SymmetricTreeEnsemble
from foldwise.passengers.columns import KEY, NUMERIC_COLUMNS
from foldwise.sources.tables import read_table

# Features that a saved tree can use in a threshold split.
TREE_SPLIT_FEATURES = (*NUMERIC_COLUMNS, "cryo_sleep", "vip")


def load_saved_trees(spark: SparkSession, data_dir: str) -> SymmetricTreeEnsemble:
    """Load and validate the ``saved_trees`` table."""
    return SymmetricTreeEnsemble.load(
        read_table(spark, data_dir, "saved_trees"), TREE_SPLIT_FEATURES
    )


def predict_with_saved_trees(
    passengers: DataFrame, ensemble: SymmetricTreeEnsemble, quorum: int | None
) -> DataFrame:
    """Return each passenger's key with the hard and soft votes of the fold models."""
    return ensemble.probabilities(passengers, KEY).select(
        KEY, *vote_columns(F.col("probabilities"), quorum)
    )
