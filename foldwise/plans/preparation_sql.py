"""DuckDB reference queries for the feature engineering and feature selection jobs."""

from foldwise.plans.encoding_sql import MIXED_ENCODED
from foldwise.plans.shared_sql import (
    AGE_GROUP,
    PASSENGERS,
    SPENDING_TOTALS,
    render_per_column,
)

ENGINEERED_FEATURES = f"""
SELECT * EXCLUDE (age, id_group, id_num, cabin_side, transported), {SPENDING_TOTALS}, {AGE_GROUP}, transported
FROM {PASSENGERS}"""

SELECTED_FEATURES = f"""
SELECT split, row_id, plain.destination, plain.home_planet, plain.age_group,
    {render_per_column("mixed.@ AS @_code", ["destination", "cabin_deck", "home_planet", "age_group"])},
    mixed.cryo_sleep_false, mixed.spa, mixed.vr_deck,
    plain.group_size, plain.consumption_high_end, plain.consumption_basic, plain.transported
FROM ({ENGINEERED_FEATURES}) AS plain JOIN ({MIXED_ENCODED}) AS mixed USING (split, row_id)"""
