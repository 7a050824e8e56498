"""Shared DuckDB SQL fragments. Each table is exposed as a view of the same name."""

from collections.abc import Iterable

CATEGORICAL_COLUMNS = (
    "home_planet",
    "cryo_sleep",
    "cabin_deck",
    "cabin_side",
    "destination",
    "vip",
)
EXPENSE_COLUMNS = ("room_service", "food_court", "shopping_mall", "spa", "vr_deck")
CONTINUOUS_COLUMNS = ("age", *EXPENSE_COLUMNS)
NUMERIC_COLUMNS = (*CONTINUOUS_COLUMNS, "group_size")
UNION = "\nUNION ALL "


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``@`` with the column name, and join with ``separator``."""
    return separator.join(template.replace("@", column) for column in columns)


PASSENGERS = """(
    SELECT 'train' AS split, * FROM passengers_train
    UNION ALL BY NAME SELECT 'test' AS split, * FROM passengers_test
)"""

SPENDING_TOTALS = """
    room_service + spa + vr_deck AS consumption_high_end, food_court + shopping_mall AS consumption_basic"""

AGE_GROUP = """
    CASE WHEN age >= 60 THEN 'Senior' WHEN age >= 40 THEN 'Middle-aged'
         WHEN age >= 18 THEN 'Young adults' WHEN age >= 0 THEN 'Minor' END AS age_group"""

ZERO_FILLED_EXPENSES = render_per_column(
    "CASE WHEN @ IS NULL AND (cryo_sleep OR age <= 12) THEN 0 ELSE @ END AS @",
    EXPENSE_COLUMNS,
)
CLIPPED_EXPENSES = render_per_column(
    "CASE WHEN @ < 0 THEN 0 ELSE @ END AS @", EXPENSE_COLUMNS
)
TEXT_OR_PLACEHOLDER = "coalesce(@::VARCHAR, 'Missing_@')"

PREDICTIONS = """(
    SELECT DISTINCT *, probability > 0.5 AS predicted FROM fold_predictions WHERE probability IS NOT NULL
)"""

OUTCOME_COUNTS = """
    count(*) FILTER (predicted AND transported) AS tp,
    count(*) FILTER (predicted AND NOT transported) AS fp,
    count(*) FILTER (NOT predicted AND NOT transported) AS tn,
    count(*) FILTER (NOT predicted AND transported) AS fn"""
