"""Unsupervised encoders based on an integer index assigned to each category."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_one_of
from foldwise.functions.cells import as_text
from foldwise.operators.encoders.base import TableEncoder
from foldwise.operators.reshape import unpivot_columns
from foldwise.operators.running import with_position
from foldwise.sources.workspace import materialize


def assign_ordinal_levels(
    train: DataFrame,
    columns: Sequence[str],
    key: str,
    read: Callable[[str], Column] = as_text,
) -> DataFrame:
    """Assign a 1-based ``level`` to each column's categories in order of first appearance."""
    long_df = unpivot_columns(train, columns, read, "category", keep=[key])
    counts_df = long_df.groupBy("column_name", "category").agg(
        F.min(key).alias("first_key"), F.count("*").alias("n_rows")
    )
    ranked_df = with_position(materialize(counts_df), ["first_key"], ["column_name"])
    return ranked_df.select(
        "column_name",
        "category",
        (F.col("position") + 1).cast("int").alias("level"),
        "n_rows",
    )


class OrdinalEncoder(TableEncoder):
    """Encodes each category as its level and unseen categories as -1. Null is treated as its own category."""

    def _learn(self, train: DataFrame) -> DataFrame:
        return assign_ordinal_levels(train, self.columns, self.key)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.table.replace(df, self.columns, "level", self.key).fillna(
            -1, self.columns
        )


def _sum_contrast(level: Column, place: Column, n_levels: int) -> Column:
    return F.when(level == n_levels, -1).when(level == place, 1).otherwise(0)


def _helmert_contrast(level: Column, place: Column, n_levels: int) -> Column:
    return F.when(level <= place, -1).when(level == place + 1, place).otherwise(0)


def _backward_difference(level: Column, place: Column, n_levels: int) -> Column:
    return (
        F.when(level <= place, place - n_levels).when(level > place, place).otherwise(0)
        / n_levels
    )


CONTRASTS = {
    "sum_contrast": _sum_contrast,
    "helmert_contrast": _helmert_contrast,
    "backward_difference": _backward_difference,
}


class ContrastEncoder(TableEncoder):
    """Encodes each of k levels as a contrast matrix row of length k - 1. Unseen categories get all zeros.

    Rows are computed directly from the level, so the matrix is never stored or joined.
    """

    def __init__(self, contrast: str, columns: Sequence[str], key: str) -> None:
        require_one_of("contrast", contrast, CONTRASTS)
        super().__init__(columns, key)
        self.contrast = contrast

    def _learn(self, train: DataFrame) -> DataFrame:
        return assign_ordinal_levels(train, self.columns, self.key)

    def transform(self, df: DataFrame) -> DataFrame:
        levels_df = self.table.replace(df, self.columns, "level", self.key)
        return levels_df.withColumns(
            {name: self._matrix_row(name) for name in self.columns}
        )

    def _matrix_row(self, column: str) -> Column:
        n_levels = max(self.table.n_categories(column), 1)
        contrast_indices = F.slice(
            F.sequence(F.lit(1), F.lit(n_levels)), 1, n_levels - 1
        )
        return F.transform(
            contrast_indices,
            lambda place: CONTRASTS[self.contrast](F.col(column), place, n_levels),
        )


class CategoryIndexer(TableEncoder):
    """Indexes the k known values from 0 in code point order. Null maps to -1 and unseen values map to k.

    The fitted table holds each column's sorted vocabulary, with ``code`` and ``n_rows``. The metadata of
    each encoded column marks it as categorical and records its number of levels.
    """

    def _learn(self, train: DataFrame) -> DataFrame:
        long_df = unpivot_columns(train, self.columns, as_text, "category").dropna()
        counts_df = materialize(
            long_df.groupBy("column_name", "category").agg(F.count("*").alias("n_rows"))
        )
        ranked_df = with_position(counts_df, ["category"], ["column_name"])
        return ranked_df.select(
            "column_name",
            "category",
            F.col("position").cast("int").alias("code"),
            "n_rows",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        n_levels = {name: self.table.n_categories(name) for name in self.columns}
        defaults = {
            f"_default_{c}": F.when(F.col(c).isNull(), -1).otherwise(k)
            for c, k in n_levels.items()
        }
        encoded_df = self.table.replace(
            df.withColumns(defaults), self.columns, "code", self.key
        )

        def build_code_column(name: str) -> Column:
            metadata = {"categorical": True, "n_levels": n_levels[name]}
            return F.coalesce(name, f"_default_{name}").alias(name, metadata=metadata)

        return encoded_df.select(
            *(
                build_code_column(name) if name in n_levels else name
                for name in df.columns
            )
        )
