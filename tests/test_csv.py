import csv
import io
import itertools
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.csv_text import split_fields
from foldwise.plans.ingestion import ingest_manifest_csv
from foldwise.sources.pairs import TrainTestPair
from foldwise.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, to_records


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def reference_split_fields(line):
    if not re.fullmatch(r'(([^",]*|"([^"]|"")*"),)+', f"{line},"):
        return None
    return next(csv.reader(io.StringIO(line)), [""])


def test_split_fields_matches_strict_parser_on_all_short_lines(spark):
    lines_df = create_small_dataframe(
        spark, [(line,) for line in generate_all_strings('a, "', 6)], "line string"
    )
    for row in to_records(lines_df.withColumn("fields", split_fields(F.col("line")))):
        assert row["fields"] == reference_split_fields(row["line"])


def test_split_fields_handles_very_long_quoted_fields(spark):
    line = '"' + 'a""' * 100_000 + '"' + ',""' * 20_000
    (fields,) = (
        create_small_dataframe(spark, [(line,)], "line string")
        .select(split_fields(F.col("line")))
        .first()
    )
    assert fields == ['a"' * 100_000] + [""] * 20_000


def test_round_trip_preserves_strings_and_numbers(spark, out):
    texts = [
        *generate_all_strings('a, "\\\n\r\t#\0﻿', 3)[1:],
        "x" * 100_000,
        "null",
        "NaN",
        '""""',
        None,
    ]
    numbers = itertools.cycle([0.1 + 0.2, 5e-324, -1.7976931348623157e308, None])
    rows = [
        (i, text, number, text) for i, (text, number) in enumerate(zip(texts, numbers))
    ]
    df = create_small_dataframe(
        spark, rows, "id bigint, middle string, number double, last string"
    )
    written = TrainTestPair(df, df.limit(0)).write_csv(out)
    assert sorted(map(tuple, written.train.collect())) == rows
    assert written.test.count() == 0


@pytest.mark.parametrize(
    "content", ["id,age\n1,old\n", "age,id\n1,2\n", "id,age\n1,2,3\n"]
)
def test_read_csv_fails_on_malformed_row_or_header(spark, tmp_path, content):
    for split in ("train", "test"):
        (tmp_path / f"{split}.csv").write_text(content)
    schema = StructType.fromDDL("id bigint, age double")
    with pytest.raises(
        Py4JJavaError, match="Malformed records|header does not conform"
    ):
        TrainTestPair.read_csv(spark, str(tmp_path), schema, schema).train.toArrow()


def test_ingestion_is_idempotent_and_loads_or_quarantines_each_line_once(
    spark, odd_dir, odd_tables, out
):
    first_result = ingest_manifest_csv(spark, odd_dir, out).toArrow()
    assert_same_rows(ingest_manifest_csv(spark, odd_dir, out), first_result)
    pair = TrainTestPair.read(spark, f"{out}/ingested")
    assert pair.test.columns == pair.train.columns[:-1]

    def get_line_keys(rows):
        return [
            (row["delivery_id"], row["file_name"], row["line_no"])
            for row in rows
            if row["line_no"] != 1
        ]

    written = [
        *to_records(pair.stacked()),
        *to_records(spark.read.parquet(f"{out}/quarantine")),
    ]
    assert sorted(get_line_keys(written)) == sorted(
        set(get_line_keys(odd_tables["manifest_lines"]))
    )
