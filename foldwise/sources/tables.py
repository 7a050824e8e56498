"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.sources import files

# Above this many input bytes per core, file splits already give a scan enough parallelism.
_SPLIT_BYTES = 16 << 20

_PASSENGER_SCHEMA = (
    "row_id bigint, id_group bigint, id_num int, home_planet string, cryo_sleep boolean, cabin_deck string, "
    "cabin_side string, destination string, age double, vip boolean, room_service double, food_court double, "
    "shopping_mall double, spa double, vr_deck double, group_size int"
)

SCHEMAS = {
    "passengers_train": f"{_PASSENGER_SCHEMA}, transported boolean",
    "passengers_test": _PASSENGER_SCHEMA,
    "sample_submission": "row_id bigint, passenger_id string, transported boolean",
    "manifest_lines": (
        "delivery_id bigint, file_name string, line_no bigint, line_text string, sent_at timestamp"
    ),
    "cv_runs": (
        "run_id bigint, experiment string, model_name string, encoding_name string, started_at timestamp"
    ),
    "fold_predictions": (
        "run_id bigint, row_id bigint, fold int, transported boolean, probability double, scored_at timestamp"
    ),
    "feature_attributions": "run_id bigint, row_id bigint, feature string, attribution double",
    "fold_votes": "run_id bigint, row_id bigint, fold int, probability double, scored_at timestamp",
    "saved_trees": (
        "tree_id bigint, fold int, splits array<struct<feature: string, threshold: double>>, "
        "leaf_values array<double>, leaf_rows array<bigint>"
    ),
    "search_spaces": (
        "param_id bigint, model_name string, param_name string, param_type string, low_bound double, "
        "high_bound double, log_scale boolean, choices array<string>"
    ),
    "tuning_trials": (
        "trial_id bigint, study_id bigint, model_name string, encoding_name string, metric string, "
        "params array<struct<param_name: string, param_value: string>>, rung_scores array<double>, "
        "score double, finished_at timestamp"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema. Applying the declared schema would fill missing columns with nulls."""
    return spark.read.parquet(get_table_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a report, without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged."""
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(paths) >= parallelism
        or sum(files.signature(spark, unquote(path))["bytes"] for path in paths)
        > parallelism * _SPLIT_BYTES
    ):
        return df
    return df.repartition(parallelism, key)
