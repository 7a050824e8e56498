"""The train/test pair used as the input and output of every preprocessing stage."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.checks import infer_feature_types, require_same_features
from foldwise.session import map_concurrently
from foldwise.sources import files
from foldwise.sources.tables import read_table, get_table_path, table_schema
from foldwise.sources.workspace import (
    materialize,
    get_overwrite_writer,
    overwrite_table,
)

SPLITS = ("train", "test")

# RFC 4180 quoting without whitespace trimming, so that strings round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so each must be small enough for a single task.
CSV_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class TrainTestPair:
    """A labelled train table and a test table with the same features."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> TrainTestPair:
        """Read a pair saved to ``folder`` by ``write``."""
        return cls(*(spark.read.parquet(f"{folder}/{split}") for split in SPLITS))

    @classmethod
    def read_csv(
        cls,
        spark: SparkSession,
        folder: str,
        train_schema: StructType,
        test_schema: StructType,
    ) -> TrainTestPair:
        """Read ``train.csv`` and ``test.csv``; a header mismatch or a malformed row fails the job."""

        def read_split(split: str, schema: StructType) -> DataFrame:
            reader = spark.read.options(
                **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
            )
            return reader.schema(schema).csv(f"{folder}/{split}.csv")

        return cls(read_split("train", train_schema), read_split("test", test_schema))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> TrainTestPair:
        """Apply ``transform`` to each split independently; any Spark jobs it triggers run concurrently."""
        return self.map_splits(lambda _, df: transform(df))

    def map_splits(
        self, transform: Callable[[str, DataFrame], DataFrame]
    ) -> TrainTestPair:
        """Like ``map``, but ``transform`` also receives the split name."""
        spark = self.train.sparkSession
        return TrainTestPair(
            *map_concurrently(
                spark, lambda split: transform(split, getattr(self, split)), SPLITS
            )
        )

    def stacked(self) -> DataFrame:
        """Union train and test with a leading ``split`` column. Missing columns are filled with nulls."""
        train_df, test_df = (
            getattr(self, split).select(F.lit(split).alias("split"), "*")
            for split in SPLITS
        )
        return train_df.unionByName(test_df, allowMissingColumns=True)

    def require_same_features(self, label: str, ignore: Collection[str] = ()) -> None:
        """Raise if the splits differ in feature names or types, excluding ``label`` and ``ignore``."""
        exclude = {label, *ignore}
        require_same_features(
            infer_feature_types(self.train, exclude),
            infer_feature_types(self.test, exclude),
        )

    def materialized(self) -> TrainTestPair:
        return self.map(materialize)

    def write(self, folder: str) -> TrainTestPair:
        """Overwrite the ``train`` and ``test`` Parquet tables and read them back."""
        return self.map_splits(
            lambda split, df: overwrite_table(df, f"{folder}/{split}")
        )

    def write_csv(self, folder: str) -> TrainTestPair:
        """Write ``train.csv`` and ``test.csv`` and read them back. Empty strings are read back as null."""

        def write_split(split: str, df: DataFrame) -> DataFrame:
            writer = get_overwrite_writer(df, f"{folder}/{split}.csv")
            writer.save(
                format="csv",
                **CSV_OPTIONS,
                emptyValue="",
                maxRecordsPerFile=CSV_ROWS_PER_FILE,
            )
            return df

        self.map_splits(write_split)
        return TrainTestPair.read_csv(
            self.train.sparkSession, folder, self.train.schema, self.test.schema
        )


def get_passenger_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the raw train and test Parquet paths, falling back to ``train.csv`` and ``test.csv``."""
    parquet = [get_table_path(data_dir, f"passengers_{s}") for s in SPLITS]
    csv = [f"{data_dir}/{s}.csv" for s in SPLITS]
    return (
        csv
        if not files.exists(spark, parquet[0]) and files.exists(spark, csv[0])
        else parquet
    )


def read_passengers(spark: SparkSession, data_dir: str) -> TrainTestPair:
    """Read the raw train and test passenger tables."""
    table_names = [f"passengers_{split}" for split in SPLITS]
    if get_passenger_paths(spark, data_dir)[0].endswith(".csv"):
        return TrainTestPair.read_csv(spark, data_dir, *map(table_schema, table_names))
    return TrainTestPair(*(read_table(spark, data_dir, name) for name in table_names))
