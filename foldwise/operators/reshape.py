"""Unpivot columns into rows so that a single aggregation covers all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_fn: Callable[[str], Column],
    value_name: str,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``keep``, ``column_name`` and the value computed by ``value_fn``."""
    wide_df = df.select(
        *keep, *(value_fn(name).alias(f"_cell_{i}") for i, name in enumerate(columns))
    )
    value_cols = [F.col(f"_cell_{i}").alias(name) for i, name in enumerate(columns)]
    return wide_df.unpivot(
        wide_df.columns[: len(keep)], value_cols, "column_name", value_name
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
