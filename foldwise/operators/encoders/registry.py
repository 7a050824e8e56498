"""Registry for creating encoders by name, either one for all columns or one per group of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from foldwise.checks import require_one_of
from foldwise.functions.label_statistics import ENCODING_FORMULAS
from foldwise.operators.encoders.base import Encoder
from foldwise.operators.encoders.label import LabelEncoder
from foldwise.operators.encoders.levels import (
    CONTRASTS,
    CategoryIndexer,
    ContrastEncoder,
    OrdinalEncoder,
)
from foldwise.operators.encoders.one_hot import BooleanOneHotEncoder, OneHotEncoder

_PARAMETERLESS_ENCODERS = {
    "ordinal": OrdinalEncoder,
    "index": CategoryIndexer,
    "one_hot": OneHotEncoder,
    "sparse_one_hot": partial(OneHotEncoder, sparse=True),
    "boolean_one_hot": BooleanOneHotEncoder,
}
ENCODER_NAMES = (*ENCODING_FORMULAS, *CONTRASTS, *_PARAMETERLESS_ENCODERS)


def make_encoder(
    name: str, columns: Sequence[str], key: str, label: str, validation: str = "none"
) -> Encoder:
    """Return an unfitted encoder. ``label`` and ``validation`` apply only to target encoders."""
    require_one_of("encoder", name, ENCODER_NAMES)
    if name in ENCODING_FORMULAS:
        return LabelEncoder(name, columns, key, label, validation)
    if name in CONTRASTS:
        return ContrastEncoder(name, columns, key)
    return _PARAMETERLESS_ENCODERS[name](columns, key)


class MixedEncoder(Encoder):
    """Applies each named encoder to its own list of columns."""

    def __init__(
        self,
        columns_by_encoder: Mapping[str, Sequence[str]],
        key: str,
        label: str,
        validation: str = "double",
    ) -> None:
        super().__init__(
            [name for columns in columns_by_encoder.values() for name in columns], key
        )
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(
                f"A column is listed more than once in {dict(columns_by_encoder)}"
            )
        encoders = {
            n: make_encoder(n, columns, key, label, validation)
            for n, columns in columns_by_encoder.items()
        }
        self.parts = {
            name: encoder for name, encoder in encoders.items() if encoder.columns
        }

    def fit(self, train: DataFrame, path: str | None = None) -> Self:
        for name, encoder in self.parts.items():
            encoder.fit(train, path and f"{path}/{name}")
        return self

    def load(self, spark: SparkSession, path: str) -> Self:
        for name, encoder in self.parts.items():
            encoder.load(spark, f"{path}/{name}")
        return self

    def save(self, path: str) -> None:
        for name, encoder in self.parts.items():
            encoder.save(f"{path}/{name}")

    def fit_transform(self, train: DataFrame, path: str | None = None) -> DataFrame:
        for name, encoder in self.parts.items():
            train = encoder.fit_transform(train, path and f"{path}/{name}")
        return train

    def transform(self, df: DataFrame) -> DataFrame:
        for encoder in self.parts.values():
            df = encoder.transform(df)
        return df
