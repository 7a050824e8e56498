"""Jobs that ingest and profile raw CSV lines, and export a train/test pair as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.passengers.columns import LABEL
from foldwise.passengers.deliveries import passenger_format
from foldwise.session import run_concurrently
from foldwise.sources import manifests
from foldwise.sources.pairs import read_passengers
from foldwise.sources.tables import read_table
from foldwise.sources.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
)


def _read_and_validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "manifest_lines")
    headers = materialize(passenger_format().check_headers(lines))
    return passenger_format().check_lines(
        manifests.join_headers(manifests.deduplicate_data_lines(lines), headers, lines)
    )


def ingest_manifest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into typed train and test tables, and quarantine invalid lines.

    Overwrites ``ingested/train``, ``ingested/test`` and ``quarantine``. Returns the
    accepted lines with their typed values.
    """
    folder = resolve_output_folder(spark, output_dir)
    validated_df = materialize(_read_and_validate_lines(spark, data_dir))
    accepted_pair, _ = run_concurrently(
        spark,
        lambda: passenger_format().accepted(validated_df).write(f"{folder}/ingested"),
        lambda: overwrite_table(
            manifests.get_rejected_lines(validated_df), f"{folder}/quarantine"
        ),
    )
    return accepted_pair.stacked().drop("split")


def quarantine_manifest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each invalid CSV line to ``quarantine`` with its first rejection reason."""
    rejected_df = manifests.get_rejected_lines(
        _read_and_validate_lines(spark, data_dir)
    )
    return overwrite_table(
        rejected_df, f"{resolve_output_folder(spark, output_dir)}/quarantine"
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from a full scan of each delivered file, and count blank values per column."""
    return manifests.profile_columns(
        read_table(spark, data_dir, "manifest_lines")
    ).drop("all_numbers")


def check_train_test_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivery's train and test files match in column names and kinds (numeric or not)."""
    return manifests.compare_schemas(
        read_table(spark, data_dir, "manifest_lines"), LABEL
    )


def export_csv_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the passengers to ``export/train.csv`` and ``export/test.csv``, and return the rows read back."""
    return (
        read_passengers(spark, data_dir)
        .write_csv(f"{resolve_output_folder(spark, output_dir)}/export")
        .stacked()
    )
