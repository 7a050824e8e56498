"""Argument and schema validation that fails before any data is read."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

CATEGORICAL = "categorical"
NUMERIC = "numeric"


def require_one_of(description: str, name: str, allowed: Collection[str]) -> None:
    """Raise ``ValueError`` unless ``name`` is in ``allowed``."""
    if name not in allowed:
        raise ValueError(
            f"Unknown {description} {name!r}; expected one of {sorted(allowed)}"
        )


def require_integer(description: str, value: object, at_least: int) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer greater than or equal to ``at_least``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < at_least:
        raise ValueError(
            f"The {description} must be an integer of at least {at_least}, not {value!r}"
        )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from ``df``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"Columns {missing} are absent; the table has {df.columns}")


def require_no_column_conflicts(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` already has a column that an operator would overwrite."""
    conflicts = [name for name in names if name in df.columns]
    if conflicts:
        raise ValueError(
            f"Rename or drop the columns {conflicts}, whose names are needed here"
        )


def infer_feature_types(df: DataFrame, exclude: Collection[str] = ()) -> dict[str, str]:
    """Map each column not in ``exclude`` to its feature type. Strings and booleans are categorical."""
    feature_types = {}
    for field in df.schema:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, (StringType, BooleanType)):
            feature_types[field.name] = CATEGORICAL
        elif isinstance(field.dataType, NumericType):
            feature_types[field.name] = NUMERIC
        else:
            raise TypeError(
                f"Column {field.name!r} of type {field.dataType.simpleString()} is no feature"
            )
    return feature_types


def get_features_of_type(
    feature_types: Mapping[str, str], feature_type: str
) -> list[str]:
    """Return the features of the given type, in column order."""
    require_one_of("feature kind", feature_type, (CATEGORICAL, NUMERIC))
    return [name for name in feature_types if feature_types[name] == feature_type]


def require_same_features(
    expected: Mapping[str, str], actual: Mapping[str, str]
) -> None:
    """Raise ``ValueError`` unless the feature names and types match, ignoring order."""
    differences = [
        f"{name} is {actual.get(name, 'absent')}, expected {expected.get(name, 'absent')}"
        for name in sorted({*expected, *actual})
        if expected.get(name) != actual.get(name)
    ]
    if differences:
        raise ValueError("The features differ: " + "; ".join(differences))
