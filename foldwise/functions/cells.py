"""Row-level expressions for filling, clipping and binning. A null condition is treated as false."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def missing_placeholder(column: str) -> str:
    """Return the placeholder string for a missing category in ``column``."""
    return f"Missing_{column}"


def quoted_col(column: str) -> Column:
    """Reference a column whose name may contain dots or backticks."""
    return F.col(f"`{column.replace('`', '``')}`")


def as_text(column: str) -> Column:
    """Cast a categorical column to string; booleans become ``true`` and ``false``."""
    return F.col(column).cast("string")


def text_or_placeholder(column: str) -> Column:
    return F.coalesce(as_text(column), F.lit(missing_placeholder(column)))


def fill_where(column: str, condition: Column, value: Any) -> Column:
    """Fill nulls with ``value`` where ``condition`` is true."""
    return F.coalesce(F.col(column), F.when(condition, value))


def overwrite_where(column: str, condition: Column, value: Any) -> Column:
    """Replace both null and non-null values with ``value`` where ``condition`` is true."""
    return F.when(condition, value).otherwise(F.col(column))


def clip_lower(value: Column, bound: float = 0.0) -> Column:
    """Clip values to a minimum of ``bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < bound, bound).otherwise(value)


def row_sum(terms: Sequence[str | Column]) -> Column:
    """Sum the terms from left to right; the result is null if any term is null."""
    return reduce(
        operator.add, (F.col(term) if isinstance(term, str) else term for term in terms)
    )


def any_of(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions)


def left_closed_bins(column: str, lower_bounds: Mapping[str, float]) -> Column:
    """Return the name of the left-closed bin containing the value, or null below the lowest bound."""
    bins_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return F.coalesce(
        *(F.when(F.col(column) >= lower_bounds[name], name) for name in bins_desc)
    )


def safe_divide(
    numerator: Column, denominator: Column, undefined: float = 0.0
) -> Column:
    """Divide, returning ``undefined`` if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(undefined))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
