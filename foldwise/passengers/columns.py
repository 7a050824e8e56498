"""Column roles for the passenger tables."""

KEY = "row_id"
GROUP = "id_group"
LABEL = "transported"
NON_FEATURE_COLUMNS = (KEY, GROUP, "id_num", LABEL)

CATEGORICAL_COLUMNS = (
    "home_planet",
    "cryo_sleep",
    "cabin_deck",
    "cabin_side",
    "destination",
    "vip",
)
EXPENSE_COLUMNS = ("room_service", "food_court", "shopping_mall", "spa", "vr_deck")
# Numeric columns that may contain nulls or outliers; group_size is always populated.
CONTINUOUS_COLUMNS = ("age", *EXPENSE_COLUMNS)
NUMERIC_COLUMNS = (*CONTINUOUS_COLUMNS, "group_size")

# All features, in schema order.
FEATURES = (
    "home_planet",
    "cryo_sleep",
    "cabin_deck",
    "cabin_side",
    "destination",
    "age",
    "vip",
    *EXPENSE_COLUMNS,
    "group_size",
)
