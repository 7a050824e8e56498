"""Reader for the out-of-fold passenger predictions logged by earlier runs. The log may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.metrics import to_class_counts
from foldwise.passengers.columns import KEY, LABEL
from foldwise.sources.tables import read_table

RUN_KEYS = ["run_id"]
RUN_FOLD_KEYS = ["run_id", "fold"]
RUN_ROW_KEYS = ["run_id", KEY]


def read_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions with a non-null probability as class counts, deduplicated by run and passenger."""
    predictions = read_table(spark, data_dir, "fold_predictions")
    return to_class_counts(
        predictions.filter(F.isnotnull("probability")).dropDuplicates(RUN_ROW_KEYS),
        LABEL,
    )
