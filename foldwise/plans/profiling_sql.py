"""DuckDB reference queries for the profiling jobs."""

from itertools import combinations

from foldwise.plans.imputation_sql import IMPUTED_BY_RULES
from foldwise.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    CLIPPED_EXPENSES,
    ZERO_FILLED_EXPENSES,
    CONTINUOUS_COLUMNS,
    NUMERIC_COLUMNS,
    PASSENGERS,
    TEXT_OR_PLACEHOLDER,
    UNION,
    render_per_column,
)

_COLUMNS_BY_KIND = {"categorical": CATEGORICAL_COLUMNS, "numeric": NUMERIC_COLUMNS}
_SPLITS = "(VALUES ('train'), ('test')) AS splits (split)"

IMPUTABLE_COLUMNS = UNION.join(
    f"""
    SELECT '{name}' AS column_name, '{kind}' AS kind,
        count(*) FILTER (split = 'train') AS train_nulls, count(*) FILTER (split = 'test') AS test_nulls,
        train_nulls > 0 AS imputable, train_nulls = 0 AND test_nulls > 0 AS null_only_in_test
    FROM {PASSENGERS} WHERE {name} IS NULL"""
    for kind, names in _COLUMNS_BY_KIND.items()
    for name in names
)

MISSING_CELLS = UNION.join(
    f"SELECT split, row_id, '{name}' AS column_name, '{kind}' AS kind FROM {PASSENGERS} WHERE {name} IS NULL"
    for kind, names in _COLUMNS_BY_KIND.items()
    for name in names
)

NUMERIC_PROFILES = render_per_column(
    f"""
    SELECT split, '@' AS column_name, count(@) AS n_known, count(row_id) - count(@) AS n_null,
        avg(@) AS mean_value, stddev_samp(@) AS std_value, min(@)::DOUBLE AS min_value,
        quantile_cont(@, 0.25) AS p25, quantile_cont(@, 0.5) AS p50, quantile_cont(@, 0.75) AS p75,
        max(@)::DOUBLE AS max_value
    FROM {_SPLITS} LEFT JOIN {PASSENGERS} USING (split) GROUP BY split""",
    NUMERIC_COLUMNS,
    UNION,
)


def _build_profile_sql(stage: str) -> str:
    template = f"""
    SELECT split, '@' AS column_name, count(@) AS known_{stage}, count(row_id) - count(@) AS nulls_{stage},
        avg(@) AS mean_{stage}, stddev_samp(@) AS std_{stage}, min(@) AS min_{stage},
        median(@) AS median_{stage}, max(@) AS max_{stage}
    FROM {_SPLITS} LEFT JOIN rows_{stage} USING (split) GROUP BY split"""
    return render_per_column(template, CONTINUOUS_COLUMNS, UNION)


def _build_correlation_sql(stage: str) -> str:
    return UNION.join(
        f"""
        SELECT split, '{x}' AS column_name, '{y}' AS other_column, count({x} + {y}) AS rows_{stage},
            nullif(corr({x}, {y}), 'NaN') AS correlation_{stage}
        FROM {_SPLITS} LEFT JOIN rows_{stage} USING (split) GROUP BY split"""
        for x, y in combinations(CONTINUOUS_COLUMNS, 2)
    )


_BEFORE_AFTER_CTES = f"""
rows_before AS {PASSENGERS},
ruled AS (SELECT * REPLACE ({ZERO_FILLED_EXPENSES}) FROM rows_before),
filled AS (
    SELECT split, row_id, {render_per_column("coalesce(@, median(@) OVER (PARTITION BY split)) AS @", CONTINUOUS_COLUMNS)} FROM ruled
),
rows_after AS (SELECT * REPLACE ({CLIPPED_EXPENSES}) FROM filled)"""

COMPARED_PROFILES = f"""
WITH {_BEFORE_AFTER_CTES}
SELECT * FROM ({_build_profile_sql("before")}) JOIN ({_build_profile_sql("after")}) USING (split, column_name)"""

COMPARED_CORRELATIONS = f"""
WITH {_BEFORE_AFTER_CTES}
SELECT * FROM ({_build_correlation_sql("before")}) JOIN ({_build_correlation_sql("after")}) USING (split, column_name, other_column)"""

_CATEGORY_COUNTS = f"""
    SELECT split, '@' AS column_name, {TEXT_OR_PLACEHOLDER} AS category,
        count(*) FILTER (NOT imputed) AS rows_before, count(*) FILTER (imputed) AS rows_after
    FROM versions GROUP BY ALL"""

COMPARED_CATEGORIES = f"""
WITH versions AS (
    SELECT false AS imputed, * FROM {PASSENGERS} UNION ALL BY NAME SELECT true AS imputed, * FROM ({IMPUTED_BY_RULES})
)
SELECT *, {render_per_column("coalesce(rows_@ / nullif(sum(rows_@) OVER feature, 0), 0) AS share_@", ["before", "after"])}
FROM ({render_per_column(_CATEGORY_COUNTS, CATEGORICAL_COLUMNS, UNION)})
WINDOW feature AS (PARTITION BY split, column_name)"""
