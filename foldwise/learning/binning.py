"""Encode features as integer levels: bin indices for numeric features, category indices for categorical ones.

Levels can represent nulls and unseen categories, and allow duplicate rows to be merged into one weighted row
before training. Each category gets its own level from a dictionary stored as a lookup table.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.checks import (
    CATEGORICAL,
    NUMERIC,
    infer_feature_types,
    get_features_of_type,
    require_integer,
    require_same_features,
)
from foldwise.functions.cells import as_text
from foldwise.operators.encoders.base import CategoryTable
from foldwise.operators.quantiles import compute_order_statistics
from foldwise.operators.reshape import unpivot_columns
from foldwise.operators.running import with_position
from foldwise.session import run_concurrently
from foldwise.sources import files
from foldwise.sources.tables import create_small_dataframe
from foldwise.sources.workspace import materialize, overwrite_table, temporary_table

MISSING_LEVEL = 0
# Default maximum number of levels per numeric feature, including the null level.
MAX_BINS = 32
# Numeric features with at most this many edges, such as indicators, use inline comparisons instead of Bucketizer.
_MAX_INLINE_EDGES = 2

_DICTIONARY_SCHEMA = "column_name string, category string, n_rows bigint, level int"
_SALT_COLUMN = "_spread"


@dataclass(frozen=True)
class Binning:
    """A mapping from feature values to integer levels, fitted without using the label.

    Level 0 represents nulls and unseen categories. Categories are indexed from 1 in string sort order.
    A numeric value's level is 1 plus the number of ``edges`` below it; features not in ``edges`` are left unbinned.
    """

    kinds: Mapping[str, str]
    dictionary: CategoryTable
    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], max_bins: int | None = MAX_BINS
    ) -> Binning:
        """Index the categories of string and boolean features, and compute bin edges unless ``max_bins`` is None."""
        if max_bins is not None:
            require_integer("number of bins", max_bins, at_least=3)
        feature_types = infer_feature_types(df.select(*features))
        dictionary, edges = run_concurrently(
            df.sparkSession,
            lambda: CategoryTable(
                _index_categories(df, get_features_of_type(feature_types, CATEGORICAL))
            ),
            lambda: (
                _compute_quantile_edges(
                    df, get_features_of_type(feature_types, NUMERIC), max_bins - 1
                )
                if max_bins
                else {}
            ),
        )
        return cls(feature_types, dictionary, edges)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Binning:
        metadata = files.read_json(spark, f"{path}/binning.json")
        return cls(
            metadata["kinds"],
            CategoryTable(spark.read.parquet(f"{path}/categories")),
            metadata["edges"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        overwrite_table(self.dictionary.entries, f"{path}/categories")
        files.write_json(
            spark, f"{path}/binning.json", {"kinds": self.kinds, "edges": self.edges}
        )

    @property
    def features(self) -> list[str]:
        return list(self.kinds)

    @property
    def categorical(self) -> list[str]:
        return get_features_of_type(self.kinds, CATEGORICAL)

    def n_levels(self, feature: str) -> int:
        return (
            len(self.edges[feature]) + 2
            if feature in self.edges
            else self.dictionary.n_categories(feature) + 1
        )

    def restricted(self, features: Sequence[str]) -> Binning:
        edges = {name: self.edges[name] for name in features if name in self.edges}
        return replace(
            self, kinds={name: self.kinds[name] for name in features}, edges=edges
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its level. Raises if a feature is missing or differs from its fitted type."""
        require_same_features(
            self.kinds, infer_feature_types(df, exclude={*df.columns} - {*self.kinds})
        )
        indexed_df = _salted_lookup(
            self.dictionary, df, self.categorical, "level"
        ).fillna(MISSING_LEVEL, self.categorical)
        bucketizer_edges = {
            name: edges
            for name, edges in self.edges.items()
            if len(edges) > _MAX_INLINE_EDGES
        }

        def prepare_numeric(name: str) -> Column:
            if name in bucketizer_edges:
                return F.coalesce(finite_or_null(name), F.lit(-math.inf))
            return (
                _bin_by_comparison(name, self.edges[name])
                if name in self.edges
                else finite_or_null(name)
            )

        prepared_df = indexed_df.withColumns(
            {
                name: prepare_numeric(name)
                for name in get_features_of_type(self.kinds, NUMERIC)
            }
        )
        if not bucketizer_edges:
            return prepared_df
        # Spark's buckets are left-closed, so shift each split up to keep a value on an edge in the lower bin.
        splits = [
            [
                -math.inf,
                -sys.float_info.max,
                *(math.nextafter(edge, math.inf) for edge in edges),
                math.inf,
            ]
            for edges in bucketizer_edges.values()
        ]
        output_cols = {name: f"_level_{name}" for name in bucketizer_edges}
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=list(output_cols),
            outputCols=list(output_cols.values()),
        )
        return bucketizer.transform(prepared_df).select(
            *(
                (
                    F.col(output_cols[name]).cast("int").alias(name)
                    if name in output_cols
                    else name
                )
                for name in df.columns
            )
        )

    def to_categories(self, binned_df: DataFrame) -> DataFrame:
        """Decode the levels of categorical features back to their category strings."""
        return _salted_lookup(self._texts, binned_df, self.categorical, "text")

    @cached_property
    def _texts(self) -> CategoryTable:
        entries = self.dictionary.entries.withColumnRenamed("category", "text")
        return CategoryTable(entries.withColumn("category", as_text("level")))


def finite_or_null(column: str) -> Column:
    """Cast a column to double, replacing NaN and infinities with null."""
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _bin_by_comparison(column: str, edges: Sequence[float]) -> Column:
    value_sql = f"double(`{column}`)"
    level_sql = " + ".join(
        ["1", *(f"int({value_sql} > double('{edge}'))" for edge in edges)]
    )
    return F.expr(f"if(abs({value_sql}) < double('inf'), {level_sql}, 0)")


def _salted_lookup(
    table: CategoryTable, df: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    return table.replace(
        df.withColumn(_SALT_COLUMN, F.xxhash64("*")), columns, value_col, _SALT_COLUMN
    ).drop(_SALT_COLUMN)


def _index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        return create_small_dataframe(df.sparkSession, [], _DICTIONARY_SCHEMA)
    long_df = unpivot_columns(df, columns, as_text, "category").dropna()
    with temporary_table(
        long_df.groupBy("column_name", "category").agg(F.count("*").alias("n_rows"))
    ) as counts_df:
        indexed_df = with_position(counts_df, ["category"], ["column_name"])
        return materialize(
            indexed_df.select(
                *counts_df.columns, (F.col("position") + 1).cast("int").alias("level")
            )
        )


def _compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute edges for up to ``n_bins`` roughly equal-frequency bins per column; the minimum gets its own bin."""
    order_stats = compute_order_statistics(
        df,
        {name: finite_or_null(name) for name in columns},
        lambda n_non_null: [n_non_null * i // (n_bins - 1) for i in range(n_bins - 1)],
        rank_tolerance=1 / n_bins,
    )
    return {
        name: sorted({*order_stats[name].at_rank.values()} - {sys.float_info.max})
        for name in columns
    }
