"""DuckDB SQL reference queries for the final output of the passenger streaming jobs."""

from foldwise.plans.encoding_sql import PRIOR_SMOOTHED_MEAN
from foldwise.plans.shared_sql import (
    AGE_GROUP,
    CATEGORICAL_COLUMNS,
    CLIPPED_EXPENSES,
    ZERO_FILLED_EXPENSES,
    SPENDING_TOTALS,
    TEXT_OR_PLACEHOLDER,
    UNION,
    render_per_column,
)

PREPARED_PASSENGERS = f"""
SELECT row_id,
    CASE WHEN home_planet IS NOT NULL THEN home_planet
         WHEN cabin_deck IN ('A', 'B', 'C', 'T') THEN 'Europa' WHEN cabin_deck = 'G' THEN 'Earth' END AS home_planet,
    {AGE_GROUP}, {SPENDING_TOTALS}, destination_code, cabin_deck_code
FROM (SELECT * REPLACE ({CLIPPED_EXPENSES}) FROM (SELECT * REPLACE ({ZERO_FILLED_EXPENSES}) FROM passengers_test))
JOIN (
    SELECT row_id, destination AS destination_code, cabin_deck AS cabin_deck_code FROM ({PRIOR_SMOOTHED_MEAN})
) USING (row_id)"""

CATEGORY_ESTIMATES = render_per_column(
    f"""
    SELECT '@' AS column_name, {TEXT_OR_PLACEHOLDER} AS category, count(*) AS n_rows,
        count(*) FILTER (transported) AS n_transported,
        (n_transported + (SELECT avg(transported::INTEGER) FROM passengers_train)) / (n_rows + 1) AS m_estimate
    FROM passengers_train GROUP BY category""",
    CATEGORICAL_COLUMNS,
    UNION,
)
