"""DuckDB reference queries for the ingestion jobs."""

from foldwise.plans.shared_sql import PASSENGERS, render_per_column

_COLUMN_TYPES = {
    "row_id": "BIGINT",
    "id_group": "BIGINT",
    "id_num": "INTEGER",
    "home_planet": "VARCHAR",
    "cryo_sleep": "BOOLEAN",
    "cabin_deck": "VARCHAR",
    "cabin_side": "VARCHAR",
    "destination": "VARCHAR",
    "age": "DOUBLE",
    "vip": "BOOLEAN",
    "room_service": "DOUBLE",
    "food_court": "DOUBLE",
    "shopping_mall": "DOUBLE",
    "spa": "DOUBLE",
    "vr_deck": "DOUBLE",
    "group_size": "INTEGER",
    "transported": "BOOLEAN",
}
_IS_NUMBER = r"regexp_full_match(@, '-?[0-9]+(\.[0-9]+)?')"
_TYPE_CHECKS = {
    "BIGINT": "(regexp_full_match(@, '-?[0-9]+') AND try_cast(@ AS BIGINT) IS NOT NULL)",
    "INTEGER": "(regexp_full_match(@, '-?[0-9]+') AND try_cast(@ AS INTEGER) IS NOT NULL)",
    "DOUBLE": f"({_IS_NUMBER} AND coalesce(isfinite(try_cast(@ AS DOUBLE)), false))",
    "BOOLEAN": "(lower(@) IN ('true', 'false'))",
    "VARCHAR": "true",
}
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_PARSED_LINES = f"""
lines AS (
    SELECT delivery_id, file_name, line_no, line_text,
        CASE WHEN regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN},)+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(regexp_replace(f, '^"|"$', '', 'g'), '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
        ] END AS fields
    FROM (SELECT DISTINCT * FROM manifest_lines)
),
headers AS (
    SELECT delivery_id, file_name, fields AS names FROM lines
    WHERE line_no = 1 AND fields IS NOT NULL AND file_name IN ('train.csv', 'test.csv')
),
body AS (SELECT * FROM lines LEFT JOIN headers USING (delivery_id, file_name) WHERE line_no <> 1)"""

_VALIDATED_LINES = f"""{_PARSED_LINES},
expected AS (
    SELECT *, [c FOR c IN {list(_COLUMN_TYPES)} IF c <> 'transported' OR file_name = 'train.csv'] AS wanted FROM body
),
texts AS (
    SELECT *, {render_per_column("CASE WHEN '@' IN wanted THEN nullif(fields[list_position(names, '@')], '') END AS @", _COLUMN_TYPES)}
    FROM expected
),
checked AS (
    SELECT *, CASE
        WHEN file_name NOT IN ('train.csv', 'test.csv') THEN 'unknown_file'
        WHEN list_sort([n FOR n IN names IF n IN wanted]) IS DISTINCT FROM list_sort(wanted) THEN 'bad_header'
        WHEN fields IS NULL THEN 'malformed'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN row_id IS NULL OR group_size IS NULL OR (file_name = 'train.csv' AND transported IS NULL)
            THEN 'missing_value'
        WHEN {" OR ".join(render_per_column(f"(@ IS NOT NULL AND NOT {_TYPE_CHECKS[sql_type]})", [name]) for name, sql_type in _COLUMN_TYPES.items())}
            THEN 'bad_value'
    END AS reason
    FROM texts
)"""

_COLUMN_PROFILES = f"""{_PARSED_LINES},
header_columns AS (
    SELECT delivery_id, file_name, unnest(range(len(names))) AS column_no, unnest(names) AS column_name FROM headers
),
cells AS (
    SELECT delivery_id, file_name, unnest(range(len(fields))) AS column_no, unnest(fields) AS cell
    FROM body WHERE len(fields) = len(names)
),
profiles AS (
    SELECT delivery_id, file_name, column_no::INTEGER AS column_no, column_name,
        CASE WHEN bool_and({render_per_column(_TYPE_CHECKS["BIGINT"], ["cell"])}) FILTER (cell <> '') THEN 'bigint'
             WHEN coalesce(bool_and({render_per_column(_IS_NUMBER, ["cell"])}) FILTER (cell <> ''), true) THEN 'double'
             WHEN bool_and({render_per_column(_TYPE_CHECKS["BOOLEAN"], ["cell"])}) FILTER (cell <> '') THEN 'boolean'
             ELSE 'string' END AS inferred_type,
        count(*) FILTER (cell <> '') AS n_values,
        count(*) FILTER (cell = '') AS n_blank
    FROM header_columns LEFT JOIN cells USING (delivery_id, file_name, column_no)
    GROUP BY delivery_id, file_name, column_no, column_name
)"""

ACCEPTED_LINES = f"""
WITH {_VALIDATED_LINES}
SELECT delivery_id, file_name, line_no,
    {", ".join(f"try_cast({name} AS {sql_type}) AS {name}" for name, sql_type in _COLUMN_TYPES.items())}
FROM checked WHERE reason IS NULL"""

REJECTED_LINES = f"""
WITH {_VALIDATED_LINES}
SELECT delivery_id, file_name, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL"""

INFERRED_TYPES = f"WITH {_COLUMN_PROFILES} SELECT * FROM profiles"

SCHEMA_DIFFERENCES = f"""
WITH {_COLUMN_PROFILES},
kinds AS (
    SELECT delivery_id, file_name, column_name, arg_min(inferred_type, column_no) IN ('bigint', 'double') AS is_numeric
    FROM profiles WHERE column_name <> 'transported' GROUP BY ALL
),
readable AS (SELECT delivery_id FROM headers GROUP BY ALL HAVING count(*) = 2),
findings AS (
    SELECT delivery_id,
        list(column_name ORDER BY column_name) FILTER (test.is_numeric IS NULL) AS only_in_train,
        list(column_name ORDER BY column_name) FILTER (train.is_numeric IS NULL) AS only_in_test,
        list(column_name ORDER BY column_name) FILTER (train.is_numeric <> test.is_numeric) AS kind_differs
    FROM (FROM kinds WHERE file_name = 'train.csv') AS train
    FULL JOIN (FROM kinds WHERE file_name = 'test.csv') AS test USING (delivery_id, column_name)
    WHERE delivery_id IN (FROM readable)
    GROUP BY ALL
)
SELECT delivery_id,
    CASE WHEN delivery_id NOT IN (FROM readable) THEN 'unreadable'
         WHEN coalesce(only_in_train, only_in_test, kind_differs) IS NULL THEN 'ok'
         ELSE 'mismatch' END AS status,
    {render_per_column("coalesce(@, []) AS @", ["only_in_train", "only_in_test", "kind_differs"])}
FROM (SELECT DISTINCT delivery_id FROM manifest_lines) LEFT JOIN findings USING (delivery_id)"""

EXPORTED_PASSENGERS = f"""
SELECT * REPLACE ({render_per_column("nullif(@, '') AS @", [name for name in _COLUMN_TYPES if _COLUMN_TYPES[name] == "VARCHAR"])})
FROM {PASSENGERS}"""

LAST_DELIVERED_LINES = f"""
SELECT * FROM ({ACCEPTED_LINES})
QUALIFY row_number() OVER (PARTITION BY file_name, row_id ORDER BY delivery_id DESC, line_no DESC) = 1"""
