"""Parsing, validation and profiling of CSV files delivered as a table of lines.

A file is identified by ``delivery_id`` and ``file_name``, and line 1 is its header. Lines may be duplicated.
No step collects a whole file into one task, so a bulk delivery does not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from foldwise.functions.cells import any_of, array_literal, integer_divide
from foldwise.functions.csv_text import is_number, parse_value, split_fields
from foldwise.operators.lookup import lookup_join
from foldwise.sources.pairs import TrainTestPair

TRAIN_FILE = "train.csv"
TEST_FILE = "test.csv"
FILE = ["delivery_id", "file_name"]
LINE_KEY = [*FILE, "line_no"]
HEADER_LINE = 1
# Co-locating this many consecutive lines lets field counts be partially aggregated before the shuffle.
_LINES_PER_BLOCK = 1024


def is_header() -> Column:
    return F.col("line_no") == HEADER_LINE


def _is_known_file() -> Column:
    return F.col("file_name").isin(TRAIN_FILE, TEST_FILE)


def _evaluate_once(expr: Column, name: str) -> Column:
    """Alias an expensive expression via ``explode`` so that Spark does not inline it into downstream filters."""
    return F.explode(F.array(expr)).alias(name)


def _parse_fields() -> Column:
    return _evaluate_once(split_fields(F.col("line_text")), "fields")


def deduplicate_data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the distinct non-header lines."""
    return lines_df.filter(~is_header()).select(*LINE_KEY, "line_text").distinct()


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each train or test file's header into ``fields``, which is null if the header is malformed."""
    headers_df = (
        lines_df.filter(is_header() & _is_known_file())
        .select(*FILE, "line_text")
        .distinct()
    )
    return headers_df.select(*FILE, _parse_fields())


@dataclass(frozen=True)
class DeliveryFormat:
    """The expected schema and required values of delivered files. Test files omit the label column."""

    schema: StructType
    label: str
    required: Sequence[str]

    def check_headers(self, lines_df: DataFrame) -> DataFrame:
        """Check that each header has every expected column exactly once. ``places`` holds the column indices."""
        header = F.col("fields")
        test_cols = [None if name == self.label else name for name in self.schema.names]
        expected = F.when(
            F.col("file_name") == TRAIN_FILE, array_literal(self.schema.names, "string")
        )
        expected = expected.otherwise(array_literal(test_cols, "string"))
        has_each_column_once = F.forall(
            F.array_compact(expected),
            lambda name: F.size(F.array_remove(header, name)) == F.size(header) - 1,
        )
        return parse_headers(lines_df).select(
            *FILE,
            (header.isNotNull() & has_each_column_once).alias("header_ok"),
            F.size(header).alias("n_fields"),
            F.transform(
                expected, lambda name: F.array_position(header, name).cast("int") - 1
            ).alias("places"),
        )

    def check_lines(self, df: DataFrame) -> DataFrame:
        """Parse and validate lines from ``join_headers``. Rejected lines keep their raw text and get a ``reason``."""
        names = self.schema.names
        raw_cols = {
            f"_{name}": F.get("fields", F.get("places", index))
            for index, name in enumerate(names)
        }
        values = {
            field.name: parse_value(F.col(f"_{field.name}"), field.dataType)
            for field in self.schema
        }
        typed_df = (
            df.withColumn("fields", split_fields(F.col("line_text")))
            .withColumns(raw_cols)
            .withColumns(values)
        )
        reason = (
            F.when(~_is_known_file(), "unknown_file")
            .when(~F.col("header_ok").eqNullSafe(True), "bad_header")
            .when(F.col("fields").isNull(), "malformed")
            .when(F.size("fields") != F.col("n_fields"), "field_count")
            .when(
                any_of([F.col(f"_{name}") == "" for name in self.required]),
                "missing_value",
            )
            .when(
                any_of([F.isnull(name) & (F.col(f"_{name}") != "") for name in names]),
                "bad_value",
            )
        )
        rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
            "line_text"
        )
        return typed_df.select("*", _evaluate_once(reason, "reason")).select(
            *LINE_KEY, *names, "reason", rejected_text
        )

    def accepted(self, checked_df: DataFrame) -> TrainTestPair:
        """Split the valid rows from ``check_lines`` into typed train and test DataFrames."""
        valid_df = checked_df.filter(F.col("reason").isNull()).select(
            *LINE_KEY, *self.schema.names
        )
        train_df, test_df = (
            valid_df.filter(F.col("file_name") == name)
            for name in (TRAIN_FILE, TEST_FILE)
        )
        return TrainTestPair(train_df, test_df.drop(self.label))


def join_headers(
    lines_df: DataFrame, headers_df: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Left join each line to its file's checked header. ``headers_df`` must be materialized."""
    return lookup_join(
        lines_df, headers_df, FILE, spread_by="line_no", key_source=key_source
    )


def is_awaiting_header() -> Column:
    """Return a predicate for train or test lines from ``join_headers`` whose header has not arrived yet."""
    return _is_known_file() & F.col("header_ok").isNull()


def get_rejected_lines(checked_df: DataFrame) -> DataFrame:
    """Return the lines rejected by ``check_lines``, with the rejection reason."""
    return checked_df.filter(F.isnotnull("reason")).select(
        *LINE_KEY, "reason", "line_text"
    )


def profile_columns(lines_df: DataFrame) -> DataFrame:
    """Profile each file's columns by position, using the lines whose field count matches the header.

    ``inferred_type`` is the narrowest type that fits every value; ``all_numbers`` flags numeric columns.
    """
    column_key = [*FILE, "n_fields", "column_no"]
    n_fields = F.size("fields").alias("n_fields")
    columns_df = parse_headers(lines_df).select(
        *FILE, n_fields, F.posexplode("fields").alias("column_no", "column_name")
    )
    fields_df = (
        deduplicate_data_lines(lines_df.filter(_is_known_file()))
        .repartition(*FILE, integer_divide(F.col("line_no"), _LINES_PER_BLOCK))
        .select(*FILE, _parse_fields())
        .select(*FILE, n_fields, F.posexplode("fields").alias("column_no", "text"))
    )
    text = F.col("text")
    counts_df = fields_df.groupBy(column_key).agg(
        F.count_if(text != "").alias("n_values"),
        F.count_if(text == "").alias("n_blank"),
        F.count(parse_value(text, LongType())).alias("n_integers"),
        F.count_if(is_number(text)).alias("n_numbers"),
        F.count(parse_value(text, BooleanType())).alias("n_booleans"),
    )
    n_values = F.col("n_values")
    is_numeric = F.col("n_numbers") == n_values
    inferred_type = (
        F.when((n_values > 0) & (F.col("n_integers") == n_values), "bigint")
        .when(is_numeric, "double")
        .when(F.col("n_booleans") == n_values, "boolean")
        .otherwise("string")
    )
    profile_df = columns_df.join(counts_df, column_key, "left").fillna(0)
    return profile_df.select(
        *FILE,
        "column_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        "n_values",
        "n_blank",
        is_numeric.alias("all_numbers"),
    )


def compare_schemas(lines_df: DataFrame, label: str) -> DataFrame:
    """Compare train and test column names and types (numeric or non-numeric) for each delivery."""

    def first_column_is_numeric(file_name: str) -> Column:
        return F.min_by(
            "all_numbers", F.when(F.col("file_name") == file_name, F.col("column_no"))
        )

    def collect_column_names(condition: Column) -> Column:
        name = F.col("column_name")
        return F.sort_array(F.collect_list(F.when(condition & (name != label), name)))

    train, test = F.col("train"), F.col("test")
    checks = {
        "only_in_train": test.isNull(),
        "only_in_test": train.isNull(),
        "kind_differs": train != test,
    }
    readable_df = (
        profile_columns(lines_df)
        .groupBy("delivery_id", "column_name")
        .agg(
            first_column_is_numeric(TRAIN_FILE).alias("train"),
            first_column_is_numeric(TEST_FILE).alias("test"),
        )
        .groupBy("delivery_id")
        .agg(
            ((F.count(train) > 0) & (F.count(test) > 0)).alias("readable"),
            *(
                collect_column_names(condition).alias(check_name)
                for check_name, condition in checks.items()
            ),
        )
        .filter("readable")
    )
    status = (
        F.when(F.col("readable").isNull(), "unreadable")
        .when(F.size(F.concat(*checks)) == 0, "ok")
        .otherwise("mismatch")
    )
    deliveries_df = (
        lines_df.select("delivery_id")
        .distinct()
        .join(readable_df, "delivery_id", "left")
    )
    mismatch_cols = (
        F.coalesce(check_name, F.array()).alias(check_name) for check_name in checks
    )
    return deliveries_df.select("delivery_id", status.alias("status"), *mismatch_cols)
