"""One-hot encoders that expand categories into 0/1 indicators named ``<column>_<value>``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Self

from pyspark.ml import feature
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.checks import require_columns
from foldwise.functions.cells import text_or_placeholder
from foldwise.operators.encoders.base import Encoder, TableEncoder
from foldwise.operators.encoders.levels import assign_ordinal_levels

# The schema is held on the driver, so the column count must not grow unbounded with the data.
MAX_COLUMNS = 10_000


class OneHotEncoder(TableEncoder):
    """Creates one indicator per training value. Null maps to ``Missing_<column>``; unseen values get all zeros.

    Each indicator becomes a column of the same name, in order of first appearance. Spark column names are case
    insensitive, so later duplicates get a ``#<level>`` suffix; the ``indicator`` metadata keeps the original name.
    With ``sparse``, each feature becomes one vector, and the fitted table names the indicator at index ``level - 1``.
    """

    def __init__(self, columns: Sequence[str], key: str, sparse: bool = False) -> None:
        super().__init__(columns, key)
        self.sparse = sparse

    @property
    def n_indicators(self) -> int:
        return sum(self.table.n_categories(name) for name in self.columns)

    def _learn(self, train: DataFrame) -> DataFrame:
        levels_df = assign_ordinal_levels(
            train, self.columns, self.key, text_or_placeholder
        )
        return levels_df.withColumn(
            "indicator", F.concat_ws("_", "column_name", "category")
        )

    def hot_names(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns with ``hot_columns``, the names of the indicators set to 1."""
        names_df = self.table.replace(
            df, self.columns, "indicator", self.key, text_or_placeholder
        )
        return names_df.withColumn(
            "hot_columns", F.array_compact(F.array(*self.columns))
        ).drop(*self.columns)

    def transform(self, df: DataFrame) -> DataFrame:
        levels_df = self.table.replace(
            df, self.columns, "level", self.key, text_or_placeholder
        )
        if self.sparse:
            return reduce(self._to_sparse_vector, self.columns, levels_df)
        return levels_df.select("*", *self._indicator_columns(df.columns)).drop(
            *self.columns
        )

    def _indicator_columns(self, existing_columns: Sequence[str]) -> list[Column]:
        if self.n_indicators > MAX_COLUMNS:
            raise ValueError(
                f"{self.n_indicators} indicators are too many for a column each; use sparse_one_hot"
            )
        used_names = {name.casefold() for name in existing_columns}
        indicators = []
        for entry in (
            e
            for name in self.columns
            for e in sorted(self.table.fetch(name), key=lambda e: e.level)
        ):
            name = entry.indicator
            while name.casefold() in used_names:
                name = f"{name}#{entry.level}"
            used_names.add(name.casefold())
            is_active = F.expr(f"double(`{entry.column_name}` <=> {entry.level})")
            indicators.append(
                is_active.alias(name, metadata={"indicator": entry.indicator})
            )
        return indicators

    def _to_sparse_vector(self, levels_df: DataFrame, column: str) -> DataFrame:
        # Map unseen values to an extra trailing index, which dropLast encodes as an all-zero vector.
        unseen_index = self.table.n_categories(column)
        metadata = {"ml_attr": {"type": "nominal", "num_vals": unseen_index + 1}}
        index = F.coalesce(F.col(column) - 1, F.lit(unseen_index)).alias(
            "_index", metadata=metadata
        )
        indexed_df = levels_df.select("*", index).drop(column)
        spark_encoder = feature.OneHotEncoder(
            inputCol="_index", outputCol=column, dropLast=True
        )
        return spark_encoder.fit(indexed_df).transform(indexed_df).drop("_index")


class BooleanOneHotEncoder(Encoder):
    """Expands a boolean into ``<column>_false`` and ``<column>_true``. Both are 0 for null.

    The possible values are fixed by the type, so no fitting is needed and the output schema is data independent.
    """

    def fit(self, train: DataFrame, path: str | None = None) -> Self:
        return self

    def load(self, spark: SparkSession, path: str) -> Self:
        return self

    def save(self, path: str) -> None:
        pass

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        indicators = {
            f"{name}_{str(value).lower()}": F.col(name).eqNullSafe(value).cast("double")
            for name in self.columns
            for value in (False, True)
        }
        return df.withColumns(indicators).drop(*self.columns)
