"""Base classes for categorical encoders, which store their fitted state as a lookup table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from foldwise.checks import require_columns
from foldwise.functions.cells import as_text, array_literal
from foldwise.operators.lookup import lookup_join, row_bytes
from foldwise.session import BROADCAST_BYTES
from foldwise.sources.workspace import materialize, overwrite_table

# Literal lookup is a linear scan, so it is only faster than a join for a small number of short values.
MAX_LITERALS = 256
MAX_LITERAL_BYTES = 16 << 10


class NotFittedError(RuntimeError):
    """An encoder was used before it was fitted or loaded."""


class Encoder(ABC):
    """Encodes categorical ``columns`` as numbers and passes all other columns through."""

    def __init__(self, columns: Sequence[str], key: str) -> None:
        self.columns = tuple(columns)
        self.key = key

    @abstractmethod
    def fit(self, train: DataFrame, path: str | None = None) -> Self:
        """Fit on ``train``, and save the fitted state to ``path`` if given."""

    @abstractmethod
    def load(self, spark: SparkSession, path: str) -> Self:
        """Load the fitted state saved at ``path`` by an encoder with the same settings."""

    @abstractmethod
    def save(self, path: str) -> None:
        """Save a copy of the fitted state to another ``path``."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Encode new rows."""

    def fit_transform(self, train: DataFrame, path: str | None = None) -> DataFrame:
        """Fit the encoder and encode the training rows."""
        return self.fit(train, path).transform(train)


class TableEncoder(Encoder):
    """An encoder whose state is a ``CategoryTable``."""

    _table: CategoryTable | None = None

    @abstractmethod
    def _learn(self, train: DataFrame) -> DataFrame:
        """Return one row per ``column_name`` and ``category``, with its ``n_rows``."""

    @property
    def table(self) -> CategoryTable:
        if self._table is None:
            raise NotFittedError(
                f"Fit or load this {type(self).__name__} before encoding with it"
            )
        return self._table

    def fit(self, train: DataFrame, path: str | None = None) -> Self:
        require_columns(train, [self.key, *self.columns])
        return self._keep(self._learn(train), path)

    def load(self, spark: SparkSession, path: str) -> Self:
        self._table = CategoryTable(spark.read.parquet(path))
        return self

    def save(self, path: str) -> None:
        overwrite_table(self.table.entries, path)

    def _keep(self, entries: DataFrame, path: str | None) -> Self:
        self._table = CategoryTable(
            overwrite_table(entries, path) if path else materialize(entries)
        )
        return self


class CategoryTable:
    """A materialized lookup table with one row per ``column_name`` and ``category``, and its count in ``n_rows``.

    Columns may have any cardinality. In the common case of a very small table, its entries are inlined
    into the query plan as literals, most frequent first, so encoding does not need a join.
    """

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries
        # Entries too large to inline into the query plan are collected as null.
        byte_limit = min(MAX_LITERAL_BYTES, BROADCAST_BYTES.of(entries.sparkSession))
        head = entries.select(
            F.when(row_bytes(entries) <= byte_limit, F.struct("*"))
        ).take(MAX_LITERALS + 1)
        self._literals = None
        if len(head) <= MAX_LITERALS and all(entry for entry, in head):
            self._literals = sorted(
                (entry for entry, in head), key=lambda entry: -entry.n_rows
            )

    @cached_property
    def _sizes(self) -> dict[str, Row]:
        aggregations = F.count("*").alias("n_categories"), F.sum(
            row_bytes(self.entries)
        ).alias("n_bytes")
        sizes = self.entries.groupBy("column_name").agg(*aggregations).collect()
        return defaultdict(
            lambda: Row(n_categories=0, n_bytes=0),
            {size.column_name: size for size in sizes},
        )

    def n_categories(self, column: str) -> int:
        return (
            self._sizes[column].n_categories
            if self._literals is None
            else len(self.fetch(column))
        )

    def fetch(self, column: str | None) -> list[Row]:
        """Collect a column's entries to the driver. Use only for low-cardinality columns."""
        if self._literals is None:
            return self.entries.filter(
                F.col("column_name").eqNullSafe(column)
            ).collect()
        return [entry for entry in self._literals if entry.column_name == column]

    def replace(
        self,
        df: DataFrame,
        columns: Sequence[str],
        value_col: str,
        key: str,
        read: Callable[[str], Column] = as_text,
    ) -> DataFrame:
        """Replace each category in ``columns`` with its ``value_col`` from the table, or null if it is unseen."""
        require_columns(df, columns)
        if self._literals is not None:
            return df.withColumns(
                {
                    column: self._search_literals(column, read(column), value_col)
                    for column in columns
                }
            )
        joined = df
        aliases = {column: f"_found_{column}" for column in columns}
        for column, name in aliases.items():
            joined = lookup_join(
                joined,
                self.entries.filter(F.col("column_name") == column).select(
                    "category", F.col(value_col).alias(name)
                ),
                {"category": read(column)},
                spread_by=key,
                table_bytes=self._sizes[column].n_bytes,
                key_source=df,
            )
        return joined.withColumns(
            {column: F.col(name) for column, name in aliases.items()}
        ).drop(*aliases.values())

    def _search_literals(self, column: str, category: Column, value_col: str) -> Column:
        mapping = {entry.category: entry[value_col] for entry in self.fetch(column)}
        null_category_value = mapping.pop(None, None)
        # Index 0 is reserved for unseen categories, and the last index for the null category.
        index = F.coalesce(
            F.array_position(array_literal(mapping, "string"), category),
            F.lit(len(mapping) + 1),
        )
        value_type = self.entries.schema[value_col].dataType.simpleString()
        return F.get(
            array_literal([None, *mapping.values(), null_category_value], value_type),
            index,
        )
