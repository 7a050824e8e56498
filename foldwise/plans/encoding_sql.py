"""DuckDB reference queries for the encoding jobs. Each per-fold encoder is refitted on its own training rows."""

from collections.abc import Sequence

from foldwise.plans.shared_sql import (
    AGE_GROUP,
    CATEGORICAL_COLUMNS,
    EXPENSE_COLUMNS,
    NUMERIC_COLUMNS,
    PASSENGERS,
    SPENDING_TOTALS,
    TEXT_OR_PLACEHOLDER,
    UNION,
    render_per_column,
)

# n, s: row and positive counts per category. all_n, all_s: totals over the encoder's training rows. p: their label mean.
_WEIGHT_OF_EVIDENCE = "CASE WHEN n < 2 THEN 0 ELSE ln((s + 1) / (all_s + 2) / ((n - s + 1) / (all_n - all_s + 2))) END"
_M_ESTIMATE = "(s + p) / (n + 1)"
_PRIOR_SMOOTHED_MEAN = f"CASE WHEN n < 2 THEN p ELSE {_M_ESTIMATE} END"
_LABEL_PRIOR = "(SELECT coalesce(avg(transported::INTEGER), 0.5) FROM passengers_train)"


def _build_test_encoding_sql(formula: str, unseen: str = _LABEL_PRIOR) -> str:
    join_template = f"""
    LEFT JOIN (
        SELECT category, {formula} AS @_code FROM (
            SELECT @ AS category, count(*) AS n, count(*) FILTER (transported) AS s,
                sum(n) OVER () AS all_n, sum(s) OVER () AS all_s, all_s / all_n AS p,
                coalesce(var_samp(transported::INTEGER), 0) AS v,
                (SELECT coalesce(var_samp(transported::INTEGER), 0) FROM passengers_train) AS all_v
            FROM passengers_train GROUP BY @
        )
    ) AS @_codes ON @_codes.category IS NOT DISTINCT FROM @"""
    return f"""
    SELECT row_id, {render_per_column(f"coalesce(@_code, {unseen}) AS @", CATEGORICAL_COLUMNS)}
    FROM passengers_test {render_per_column(join_template, CATEGORICAL_COLUMNS, separator="")}"""


WEIGHT_OF_EVIDENCE = _build_test_encoding_sql(_WEIGHT_OF_EVIDENCE, unseen="0")
SMOOTHED_TARGET = _build_test_encoding_sql(
    "p + (s / n - p) / (1 + exp(-(n - 20) / 10))"
)
M_ESTIMATE = _build_test_encoding_sql(_M_ESTIMATE)
CATEGORY_MEAN = _build_test_encoding_sql("CASE WHEN n < 2 THEN p ELSE s / n END")
JAMES_STEIN = _build_test_encoding_sql(
    "s / n + (p - s / n) * coalesce(v / nullif(v + all_v, 0), 0)"
)
PRIOR_SMOOTHED_MEAN = _build_test_encoding_sql(_PRIOR_SMOOTHED_MEAN)

_JOIN_LEVELS = """
    LEFT JOIN (
        SELECT @ AS category, row_number() OVER (ORDER BY min(row_id)) AS @_level FROM passengers_train GROUP BY @
    ) AS @_levels ON @_levels.category IS NOT DISTINCT FROM @"""

ORDINAL_LEVELS = f"""
SELECT split, row_id, {render_per_column("coalesce(@_level, -1)::INTEGER AS @", CATEGORICAL_COLUMNS)}
FROM {PASSENGERS} {render_per_column(_JOIN_LEVELS, CATEGORICAL_COLUMNS, separator="")}"""


def _build_contrast_sql(case_branches: str, sql_type: str) -> str:
    columns = ("home_planet", "cabin_deck")
    return f"""
    SELECT split, row_id,
        {render_per_column(f"[(CASE WHEN @_level IS NULL THEN 0 {case_branches} END)::{sql_type} FOR j IN range(1, @_k)] AS @", columns)}
    FROM (
        SELECT split, row_id,
            {render_per_column("@_level, (SELECT count(*) FROM (SELECT DISTINCT @ FROM passengers_train)) AS @_k", columns)}
        FROM {PASSENGERS} {render_per_column(_JOIN_LEVELS, columns, separator="")}
    )"""


SUM_CONTRASTS = _build_contrast_sql(
    "WHEN @_level = @_k THEN -1 WHEN @_level = j THEN 1 ELSE 0", "INTEGER"
)
HELMERT_CONTRASTS = _build_contrast_sql(
    "WHEN @_level <= j THEN -1 WHEN @_level = j + 1 THEN j ELSE 0", "INTEGER"
)
BACKWARD_DIFFERENCES = _build_contrast_sql(
    "WHEN @_level <= j THEN -(@_k - j) / @_k ELSE j / @_k", "DOUBLE"
)

_DICTIONARY = """
    SELECT '@' AS column_name, @::VARCHAR AS category, (row_number() OVER (ORDER BY @) - 1)::INTEGER AS code,
        count(*) AS n_rows
    FROM passengers_train WHERE @ IS NOT NULL GROUP BY @"""
_CODE = "CASE WHEN @ IS NULL THEN -1 ELSE coalesce(@_codes.code, (SELECT count(DISTINCT @) FROM passengers_train)) END"

CATEGORY_DICTIONARY = render_per_column(_DICTIONARY, CATEGORICAL_COLUMNS, UNION)

CATEGORY_CODES = f"""
SELECT split, row_id, {render_per_column(f"({_CODE})::INTEGER AS @", CATEGORICAL_COLUMNS)}, {", ".join(NUMERIC_COLUMNS)}, transported
FROM {PASSENGERS} {render_per_column(f"LEFT JOIN ({_DICTIONARY}) AS @_codes ON @_codes.category = @::VARCHAR", CATEGORICAL_COLUMNS, " ")}"""

_INDICATOR = f"'@_' || {TEXT_OR_PLACEHOLDER}"

ONE_HOT_INDICATORS = f"""
WITH indicators AS ({render_per_column(f"SELECT DISTINCT {_INDICATOR} FROM passengers_train", CATEGORICAL_COLUMNS, UNION)}),
named AS (
    SELECT split, row_id,
        [{render_per_column(f"CASE WHEN {_INDICATOR} IN (FROM indicators) THEN {_INDICATOR} END", CATEGORICAL_COLUMNS)}] AS names
    FROM {PASSENGERS}
)
SELECT split, row_id, [n FOR n IN names IF n IS NOT NULL] AS hot_columns,
    (SELECT count(*) FROM indicators)::INTEGER AS n_columns
FROM named"""


def _build_fold_count_ctes(
    columns: Sequence[str], double_validation: bool, category_expr: str = "@::VARCHAR"
) -> str:
    """Build the CTEs ``folded`` (all passengers with fold assignments) and ``fits`` (category counts per encoder)."""
    unpivot_template = f"SELECT outer_fold, inner_fold, transported, '@' AS column_name, {category_expr} AS category FROM folded"
    return f"""
numbered AS (
    SELECT *, {AGE_GROUP}, CASE WHEN split = 'train'
        THEN row_number() OVER (PARTITION BY transported ORDER BY md5('42:' || row_id)) - 1 END AS place
    FROM {PASSENGERS}
),
folded AS (SELECT *, (place % 5)::INTEGER AS outer_fold, place // 5 % 5 AS inner_fold FROM numbered),
offered AS (
    SELECT *, encoder % 5 AS o, outer_fold <> o AND {"inner_fold <> encoder // 5" if double_validation else "true"} AS seen
    FROM (SELECT *, unnest(range({25 if double_validation else 5})) AS encoder FROM ({render_per_column(unpivot_template, columns, UNION)}))
),
fits AS (
    SELECT column_name, category, o, bool_or(outer_fold IS NOT NULL) AS in_train,
        count(*) FILTER (seen) AS n, count(*) FILTER (seen AND transported) AS s,
        sum(n) OVER fit AS all_n, sum(s) OVER fit AS all_s, coalesce(all_s / nullif(all_n, 0), 0.5) AS p
    FROM offered GROUP BY column_name, category, encoder, o
    WINDOW fit AS (PARTITION BY column_name, encoder)
)"""


def _build_out_of_fold_sql(
    columns: Sequence[str],
    formula: str,
    double_validation: bool,
    leading_cols: str,
    trailing_cols: str,
) -> str:
    join_template = """
    JOIN codes AS @_codes ON @_codes.column_name = '@' AND @_codes.category IS NOT DISTINCT FROM @::VARCHAR
        AND @_codes.o IS NOT DISTINCT FROM outer_fold"""
    return f"""
    WITH {_build_fold_count_ctes(columns, double_validation)},
    codes AS (SELECT column_name, category, o, avg({formula}) AS code FROM fits GROUP BY 1, 2, ROLLUP (o))
    SELECT {leading_cols}, {render_per_column("@_codes.code AS @", columns)}, {trailing_cols} FROM folded {render_per_column(join_template, columns, separator="")}"""


SINGLE_VALIDATED = _build_out_of_fold_sql(
    CATEGORICAL_COLUMNS, _M_ESTIMATE, False, "split, row_id, outer_fold", "transported"
)

DOUBLE_VALIDATED = _build_out_of_fold_sql(
    CATEGORICAL_COLUMNS,
    _WEIGHT_OF_EVIDENCE,
    True,
    "split, row_id, outer_fold",
    f"{', '.join(NUMERIC_COLUMNS)}, transported",
)

MIXED_ENCODED = _build_out_of_fold_sql(
    ("destination", "cabin_deck", "home_planet", "age_group", "vip"),
    _PRIOR_SMOOTHED_MEAN,
    True,
    "split, row_id",
    f"""(cryo_sleep IS FALSE)::DOUBLE AS cryo_sleep_false, (cryo_sleep IS TRUE)::DOUBLE AS cryo_sleep_true,
    {", ".join(EXPENSE_COLUMNS)}, group_size, {SPENDING_TOTALS}, transported""",
)

DOUBLE_VALIDATION_MAPS = f"""
WITH {_build_fold_count_ctes(CATEGORICAL_COLUMNS, True, TEXT_OR_PLACEHOLDER)}
SELECT column_name, category, o::INTEGER AS outer_fold, avg({_WEIGHT_OF_EVIDENCE}) AS weight_of_evidence,
    avg({_M_ESTIMATE}) AS m_estimate, avg({_PRIOR_SMOOTHED_MEAN}) AS prior_smoothed_mean
FROM fits WHERE in_train GROUP BY ALL"""
