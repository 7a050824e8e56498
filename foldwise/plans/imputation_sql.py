"""DuckDB reference queries for the imputation jobs."""

from itertools import product

from foldwise.plans.shared_sql import (
    CATEGORICAL_COLUMNS,
    CLIPPED_EXPENSES,
    ZERO_FILLED_EXPENSES,
    CONTINUOUS_COLUMNS,
    PASSENGERS,
    TEXT_OR_PLACEHOLDER,
    UNION,
    render_per_column,
)

_GROUP_MODE_COLUMNS = ("home_planet", "cabin_side")
_JOIN_GROUP_MODES = render_per_column(
    """
    LEFT JOIN (
        SELECT split, id_group, first(@ ORDER BY n DESC, @) AS @_mode
        FROM (SELECT split, id_group, @, count(*) AS n FROM members WHERE @ IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    ) USING (split, id_group)""",
    _GROUP_MODE_COLUMNS,
    separator="",
)

IMPUTED_BY_RULES = f"""
WITH members AS (
    SELECT * REPLACE (
        {ZERO_FILLED_EXPENSES},
        CASE WHEN home_planet = 'Earth' OR age <= 18 THEN false ELSE vip END AS vip,
        CASE WHEN home_planet IS NOT NULL THEN home_planet
             WHEN cabin_deck IN ('A', 'B', 'C', 'T') THEN 'Europa'
             WHEN cabin_deck = 'G' THEN 'Earth' END AS home_planet
    )
    FROM {PASSENGERS} WHERE id_group IS NOT NULL
)
SELECT members.* EXCLUDE (id_group) REPLACE (
    coalesce(home_planet_mode, CASE WHEN food_court + vr_deck + spa > 2500 THEN 'Europa' END) AS home_planet,
    cabin_side_mode AS cabin_side
)
FROM members {_JOIN_GROUP_MODES}"""

FILLED_FROM_GROUP = f"""
WITH members AS {PASSENGERS}
SELECT split, row_id, members.id_group,
    {render_per_column("coalesce(@, @_mode) AS @", _GROUP_MODE_COLUMNS)},
    {render_per_column("members.@ IS NULL AND @_mode IS NOT NULL AS @_filled", _GROUP_MODE_COLUMNS)}
FROM members {_JOIN_GROUP_MODES}"""

FILLED_BY_PLACEHOLDERS_AND_MEDIANS = f"""
SELECT * REPLACE ({CLIPPED_EXPENSES}) FROM (
    SELECT split, row_id,
        {render_per_column(f"{TEXT_OR_PLACEHOLDER} AS @", CATEGORICAL_COLUMNS)},
        {render_per_column("coalesce(@, median(@) OVER (PARTITION BY split)) AS @", CONTINUOUS_COLUMNS)},
        group_size, transported
    FROM {PASSENGERS}
)"""

_CONTINUOUS_CELLS = render_per_column(
    f"""SELECT split, row_id, [home_planet, cryo_sleep::VARCHAR] AS segment, '@' AS column_name, @ AS x
    FROM {PASSENGERS}""",
    CONTINUOUS_COLUMNS,
    UNION,
)

FOLD_MEAN_FILLS = f"""
WITH cells AS ({_CONTINUOUS_CELLS}),
known AS (
    SELECT *, ntile(5) OVER (PARTITION BY column_name ORDER BY row_id) - 1 AS fold
    FROM cells WHERE split = 'train' AND x IS NOT NULL
),
seen AS (FROM (SELECT *, unnest(range(5)) AS model FROM known) WHERE fold <> model),
overall AS (SELECT column_name, model, avg(x) AS overall_mean FROM seen GROUP BY ALL),
by_segment AS (SELECT column_name, model, segment, avg(x) AS segment_mean FROM seen GROUP BY ALL),
fills AS (
    SELECT split, row_id, column_name, avg(coalesce(segment_mean, overall_mean)) AS mean
    FROM cells LEFT JOIN overall USING (column_name) LEFT JOIN by_segment USING (column_name, model, segment)
    WHERE x IS NULL GROUP BY ALL
)
SELECT split, row_id, column_name, CASE WHEN column_name <> 'age' AND mean < 0 THEN 0 ELSE mean END AS filled_value
FROM fills"""


def _build_imputation_step_ctes(step: int, round_no: int, target: str) -> str:
    group_keys = ", ".join(name for name in CATEGORICAL_COLUMNS if name != target)
    return f"""
counts_{step} AS MATERIALIZED (
    SELECT {group_keys}, {target} AS category, count(*) AS n FROM state_{step} WHERE NOT {target}_null GROUP BY ALL
),
state_{step + 1} AS MATERIALIZED (
    SELECT * EXCLUDE (fill) REPLACE (
        fill AS {target}, CASE WHEN fill <> {target} THEN {round_no} ELSE {target}_round END AS {target}_round
    )
    FROM (
        SELECT state_{step}.*, CASE WHEN {target}_null THEN coalesce(
            mode, (SELECT category FROM counts_{step} GROUP BY 1 ORDER BY sum(n) DESC, 1 LIMIT 1), {target}
        ) ELSE {target} END AS fill
        FROM state_{step} LEFT JOIN (
            SELECT {group_keys}, first(category ORDER BY n DESC, category) AS mode FROM counts_{step} GROUP BY ALL
        ) USING ({group_keys})
    )
)"""


_IMPUTATION_STEP_CTES = [
    _build_imputation_step_ctes(step, *round_and_target)
    for step, round_and_target in enumerate(product(range(1, 6), CATEGORICAL_COLUMNS))
]
_FINAL_FILLS = f"""
SELECT row_id, '@' AS column_name, @ AS filled_value, @_round AS last_changed_round
FROM state_{len(_IMPUTATION_STEP_CTES)} WHERE @_null"""

ITERATED_MODE_FILLS = f"""
WITH state_0 AS MATERIALIZED (
    SELECT row_id, {render_per_column(f"@ IS NULL AS @_null, 0 AS @_round, {TEXT_OR_PLACEHOLDER} AS @", CATEGORICAL_COLUMNS)}
    FROM passengers_train
), {",".join(_IMPUTATION_STEP_CTES)}
{render_per_column(_FINAL_FILLS, CATEGORICAL_COLUMNS, UNION)}"""
