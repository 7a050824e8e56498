"""Target encoders that replace each category with a statistic of a binary label.

With validation enabled, each training row is encoded out of fold, using only encoders fitted without it:

* ``none``: one encoder fitted on all rows. Use it only to encode rows outside the training set.
* ``single``: one encoder per outer fold, fitted on the other folds.
* ``double``: per outer fold, the mean of one encoder per inner fold, each fitted with both folds excluded.

New rows are encoded with the mean across outer folds. A single aggregation fits all of these encoders,
because each encoder's counts are a sum of the counts per category, outer fold and inner fold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_columns, require_one_of
from foldwise.functions.cells import as_text, array_literal
from foldwise.functions.label_statistics import ENCODING_FORMULAS, LabelCounts
from foldwise.functions.scores import array_mean
from foldwise.functions.seeded import DEFAULT_SEED
from foldwise.operators.encoders.base import TableEncoder
from foldwise.operators.folds import with_nested_folds
from foldwise.operators.reshape import unpivot_columns
from foldwise.sources.tables import create_small_dataframe
from foldwise.sources.workspace import materialize

VALIDATION_MODES = ("none", "single", "double")
_FOLD_COLUMNS = ["outer_fold", "inner_fold"]
_NO_FOLD = -1


class LabelEncoder(TableEncoder):
    """Target-encodes categories using one of ``ENCODING_FORMULAS``. Null is treated as its own category.

    The fitted table stores each category's ``fold_values`` and their mean, ``value``. A single row
    with a null ``column_name`` stores the defaults for unseen categories.
    """

    def __init__(
        self,
        formula: str,
        columns: Sequence[str],
        key: str,
        label: str,
        validation: str = "none",
        n_folds: int = 5,
        seed: int = DEFAULT_SEED,
    ) -> None:
        require_one_of("label encoder", formula, ENCODING_FORMULAS)
        require_one_of("validation", validation, VALIDATION_MODES)
        super().__init__(columns, key)
        self.formula = formula
        self.label = label
        self.validation = validation
        self.n_folds = n_folds
        self.seed = seed

    def fit_transform(self, train: DataFrame, path: str | None = None) -> DataFrame:
        """Fit and encode the training rows. With validation, encode out of fold and add ``outer_fold``."""
        if self.validation == "none":
            return super().fit_transform(train, path)
        require_columns(train, [self.key, self.label, *self.columns])
        folds_df = materialize(self._with_folds(train))
        self._keep(self._entries(folds_df), path)
        encoded_df = self.table.replace(folds_df, self.columns, "fold_values", self.key)
        out_of_fold_values = {
            name: F.col(name)[F.col("outer_fold")] for name in self.columns
        }
        return encoded_df.withColumns(out_of_fold_values).drop("inner_fold")

    def transform(self, df: DataFrame) -> DataFrame:
        (default_row,) = self.table.fetch(None)
        return self.table.replace(df, self.columns, "value", self.key).fillna(
            default_row.value, self.columns
        )

    def _learn(self, train: DataFrame) -> DataFrame:
        require_columns(train, [self.label])
        return self._entries(self._with_folds(train))

    def _with_folds(self, train: DataFrame) -> DataFrame:
        if self.validation == "none":
            return train.withColumns(dict.fromkeys(_FOLD_COLUMNS, F.lit(0)))
        return with_nested_folds(train, self.key, self.label, self.n_folds, self.seed)

    def _entries(self, folds_df: DataFrame) -> DataFrame:
        mappings_df = fit_fold_maps(
            folds_df,
            self.columns,
            self.label,
            [self.formula],
            self.validation,
            self.n_folds,
        )
        return mappings_df.withColumnRenamed(self.formula, "fold_values").withColumn(
            "value", array_mean(F.col("fold_values"))
        )


def fit_fold_maps(
    folds_df: DataFrame,
    columns: Sequence[str],
    label: str,
    formulas: Sequence[str],
    validation: str = "double",
    n_folds: int = 5,
    read: Callable[[str], Column] = as_text,
) -> DataFrame:
    """Return one row per ``column_name`` and ``category``, with an array of outer-fold encodings per formula.

    ``folds_df`` must contain ``outer_fold`` and ``inner_fold``. The result includes an extra row with a
    null column name that holds the defaults for unseen categories.
    """
    unpivoted_df = unpivot_columns(
        folds_df, columns, read, "category", keep=[*_FOLD_COLUMNS, label]
    )
    counts_df = materialize(
        unpivoted_df.groupBy("column_name", "category", *_FOLD_COLUMNS).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(label).cast("boolean")).alias("n_positive"),
        )
    )
    encoders = _list_encoders(
        counts_df.filter(F.col("column_name") == columns[0]), validation, n_folds
    )

    # The collected list is bounded: at most one entry per fold pair, regardless of the category's row count.
    fold_counts = F.collect_list(
        F.struct(*_FOLD_COLUMNS, "n_rows", "n_positive")
    ).alias("by_folds")
    categories_df = counts_df.groupBy("column_name", "category").agg(
        F.sum("n_rows").alias("n_rows"), fold_counts
    )
    unseen_df = create_small_dataframe(
        folds_df.sparkSession, [(None, None, 0, [])], categories_df.schema.toNullable()
    )
    encodings = (
        _encode_by_fold(F.col("by_folds"), encoders, ENCODING_FORMULAS[name]).alias(
            name
        )
        for name in formulas
    )
    return categories_df.union(unseen_df).select(
        "column_name", "category", "n_rows", *encodings
    )


def _list_encoders(counts_df: DataFrame, validation: str, n_folds: int) -> Column:
    """Return the encoders to average per outer fold, each described by its excluded folds and training totals."""
    fold_totals = (
        counts_df.groupBy(_FOLD_COLUMNS)
        .agg(F.sum("n_rows"), F.sum("n_positive"))
        .collect()
    )

    def build_encoder_spec(outer: int, inner: int) -> dict[str, int]:
        train_counts = [
            (n_rows, n_positive)
            for o, i, n_rows, n_positive in fold_totals
            if o != outer and i != inner
        ]
        n_rows, n_positive = map(sum, zip((0, 0), *train_counts))
        return {
            "outer_fold": outer,
            "inner_fold": inner,
            "n_rows": n_rows,
            "n_positive": n_positive,
        }

    outer_folds = [_NO_FOLD] if validation == "none" else range(n_folds)
    inner_folds = range(n_folds) if validation == "double" else [_NO_FOLD]
    return array_literal(
        [
            [build_encoder_spec(outer, inner) for inner in inner_folds]
            for outer in outer_folds
        ],
        "array<struct<outer_fold: int, inner_fold: int, n_rows: bigint, n_positive: bigint>>",
    )


def _encode_by_fold(
    fold_counts: Column, encoders: Column, formula: Callable[[LabelCounts], Column]
) -> Column:
    def make_counts(n_rows: Column, n_positive: Column) -> Column:
        return F.struct(n_rows.alias("n_rows"), n_positive.alias("n_positive"))

    def compute_encoding(encoder: Column) -> Column:
        def is_training_fold(entry: Column) -> Column:
            return (entry.outer_fold != encoder.outer_fold) & (
                entry.inner_fold != encoder.inner_fold
            )

        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            F.filter(fold_counts, is_training_fold),
            make_counts(zero, zero),
            lambda acc, entry: make_counts(
                acc.n_rows + entry.n_rows, acc.n_positive + entry.n_positive
            ),
            lambda acc: formula(
                LabelCounts(
                    acc.n_rows, acc.n_positive, encoder.n_rows, encoder.n_positive
                )
            ),
        )

    return F.transform(
        encoders,
        lambda fold_encoders: array_mean(F.transform(fold_encoders, compute_encoding)),
    )
