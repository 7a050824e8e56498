"""Strict parsing and type conversion of individual CSV lines.

Spark's built-in CSV reader tolerates stray quotes, padding and loose number formats. Incoming lines must
be classified as valid or malformed, so these expressions apply strict rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into fields, each either fully quoted or free of quotes; return null if it is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(line.rlike(_LINE_PATTERN), F.transform(raw_fields, _unquote))


def is_number(text: Column) -> Column:
    """Check whether ``text`` is ASCII digits with an optional minus sign and an optional fractional part."""
    return text.rlike(_NUMBER_PATTERN)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``; return null if it is empty, malformed or out of range."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, BooleanType):
        return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        number = text.try_cast(data_type)
        return F.when(is_number(text) & (F.abs(number) < float("inf")), number)
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")
