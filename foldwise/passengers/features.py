"""The engineered passenger features, their encodings, and the feature sets that models are trained on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from foldwise.checks import require_columns, require_one_of
from foldwise.functions.cells import left_closed_bins, row_sum
from foldwise.passengers.columns import GROUP, KEY, LABEL

# Maps each spending total to the expense columns it sums.
SPENDING_TOTALS = {
    "consumption_high_end": ("room_service", "spa", "vr_deck"),
    "consumption_basic": ("food_court", "shopping_mall"),
}
# Maps each age group to its inclusive lower bound.
AGE_GROUPS = {"Minor": 0, "Young adults": 18, "Middle-aged": 40, "Senior": 60}
SUPERSEDED_COLUMNS = ("age", GROUP, "id_num", "cabin_side")

# Input columns for each encoder in the Mixed encoding.
MIXED_ENCODERS = {
    "prior_smoothed_mean": (
        "destination",
        "cabin_deck",
        "home_planet",
        "age_group",
        "vip",
    ),
    "boolean_one_hot": ("cryo_sleep",),
}

# Encoding names: raw features, engineered features, and engineered features with encoded categoricals.
RAW = "Raw"
NOT_ENCODED = "NE"
MIXED = "Mixed"
# Model input features for each encoding.
FEATURE_SETS = {
    NOT_ENCODED: (
        "destination",
        "group_size",
        "home_planet",
        "age_group",
        *SPENDING_TOTALS,
    ),
    MIXED: (
        "destination",
        "cabin_deck",
        "home_planet",
        "age_group",
        "cryo_sleep_false",
        "spa",
        "vr_deck",
        "group_size",
        *SPENDING_TOTALS,
    ),
}


def with_spending_totals(passengers: DataFrame) -> DataFrame:
    """Add the spending totals. A total is null if any of its expense columns is null."""
    return passengers.withColumns(
        {
            total_col: row_sum(expense_cols)
            for total_col, expense_cols in SPENDING_TOTALS.items()
        }
    )


def engineer(passengers: DataFrame) -> DataFrame:
    """Add the spending totals and age group, and drop superseded columns. The label, if present, comes last."""
    engineered_df = with_spending_totals(passengers).withColumn(
        "age_group", left_closed_bins("age", AGE_GROUPS)
    )
    output_cols = [
        name for name in engineered_df.columns if name not in SUPERSEDED_COLUMNS
    ]
    return engineered_df.select(sorted(output_cols, key=lambda name: name == LABEL))


def select_features(
    df: DataFrame,
    encoding: str,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Select the key, the features listed for ``encoding``, and the label if present."""
    require_one_of("encoding", encoding, feature_sets)
    require_columns(df, feature_sets[encoding])
    return df.select(
        KEY, *feature_sets[encoding], *([LABEL] if LABEL in df.columns else [])
    )
