"""Helpers for writing small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from foldwise.session import BROADCAST_BYTES, WINDOW_ROWS
from foldwise.sources.tables import table_schema

# Force small test inputs through the code paths for tables too large to broadcast or process in a single task.
LOW_THRESHOLD_CONF = {
    BROADCAST_BYTES.key: 0,
    WINDOW_ROWS.key: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def write_tables(directory, tables, part=0):
    """Write one Parquet part file per table. Rows are dictionaries, and missing columns are written as null."""
    for name, rows in tables.items():
        path = Path(directory) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(table_schema(name))),
            path / f"part-{part}.parquet",
        )
    return str(directory)


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def to_records(table):
    """Return the rows of a DataFrame or an Arrow table as dictionaries."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def by_key(table, *keys):
    """Index rows by one or more columns, which must form a unique key."""
    rows = to_records(table)
    indexed = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(indexed) == len(rows)
    return indexed


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def _sort_rows(table):
    def sort_key(row):
        exact_values = [value for value in row if not isinstance(value, (float, list))]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(([*row.values()] for row in to_records(table)), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that column names and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"{left} != {right}"


@contextmanager
def session_conf(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_lines(directory):
    """Return the shared header and the data lines of a directory's CSV part files, in file name order."""
    parts = [
        path.read_text().splitlines() for path in sorted(Path(directory).glob("part-*"))
    ]
    (header,) = {lines[0] for lines in parts}
    return header, [line for lines in parts for line in lines[1:]]


def snapshot_data_files(directory):
    """Map each file under a directory to its modification time, so rewrites can be detected."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
