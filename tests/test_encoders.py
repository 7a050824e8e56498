from pathlib import Path

import pytest
from pyspark.sql import functions as F

from foldwise.operators.encoders import (
    ENCODER_NAMES,
    CategoryIndexer,
    LabelEncoder,
    MixedEncoder,
    NotFittedError,
    OneHotEncoder,
    make_encoder,
)
from foldwise.plans.encoding import encode_all_columns
from foldwise.sources.pairs import TrainTestPair
from foldwise.sources.tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    by_key,
    snapshot_data_files,
    get_physical_plan,
)

CITIES = ["Oslo", "oslo", " Oslo", "Oslo ", "Os.`lo", "", None, "Oslo"]


@pytest.fixture
def train(spark):
    rows = [
        (i, CITIES[i % 8], [True, False, None][i % 3], i % 5 < 2) for i in range(40)
    ]
    return create_small_dataframe(
        spark, rows, "id bigint, city string, flag boolean, y boolean"
    )


@pytest.fixture
def new_rows(spark):
    rows = [(0, "Oslo", True), (1, "Unseen", None), (2, None, False)]
    return create_small_dataframe(spark, rows, "id bigint, city string, flag boolean")


@pytest.mark.parametrize("name", sorted({*ENCODER_NAMES} - {"boolean_one_hot"}))
def test_transform_before_fit_raises(new_rows, name):
    with pytest.raises(NotFittedError):
        make_encoder(name, ["city"], "id", "y", "single").transform(new_rows)


def test_loaded_encoder_matches_fitted_encoder(spark, train, new_rows, out):
    columns = {"m_estimate": ["city"], "one_hot": ["flag"], "weight_of_evidence": []}
    fitted = MixedEncoder(columns, "id", "y").fit(train, out)
    assert_same_rows(
        MixedEncoder(columns, "id", "y").load(spark, out).transform(new_rows),
        fitted.transform(new_rows),
    )


@pytest.mark.parametrize("validation", ["single", "double"])
def test_out_of_fold_encoding_prevents_target_leakage(spark, validation):
    df = spark.range(1000).selectExpr("id", "string(id) AS name", "id % 2 = 0 AS y")
    encoded_df = LabelEncoder(
        "m_estimate", ["name"], "id", "y", validation
    ).fit_transform(df)
    assert {row.name for row in encoded_df.select("name").distinct().collect()} == {0.5}


def test_encoder_uses_join_only_for_high_cardinality(spark):
    for n_categories, expect_join in ((10, False), (1000, True)):
        df = spark.range(2000).selectExpr("id", f"string(id % {n_categories}) AS name")
        encoded_df = make_encoder("ordinal", ["name"], "id", "y").fit_transform(df)
        assert ("Join" in get_physical_plan(encoded_df)) == expect_join
        assert (
            encoded_df.filter(F.col("name") == F.col("id") % n_categories + 1).count()
            == 2000
        )


def test_one_hot_columns_with_similar_names_do_not_collide(spark, train, new_rows, out):
    encoder = OneHotEncoder(["city", "flag"], "id")
    written = TrainTestPair(
        encoder.fit_transform(train), encoder.transform(new_rows)
    ).write(out)
    assert written.train.drop("y").columns == written.test.columns
    assert written.test.columns[-3:] == ["flag_true", "flag_false", "flag_Missing_flag"]
    city_columns = [name for name in written.test.columns if name.startswith("city_")]
    assert len(city_columns) == 7
    for row_id, row in by_key(written.train, "id").items():
        assert [row[name] for name in city_columns] == [
            float(level == row_id % 8 % 7) for level in range(7)
        ]
    assert sum(by_key(written.test, "id")[1][name] for name in city_columns) == 0


def test_wide_one_hot_output_preserves_column_names_on_write(spark, out):
    values = [*(f"a.b `{i}`,\n" for i in range(70)), "x" * 200 + "1", "x" * 200 + "2"]
    df = create_small_dataframe(spark, enumerate(values), "id bigint, city string")
    encoder = OneHotEncoder(["city"], "id")
    written = TrainTestPair(encoder.fit_transform(df), encoder.transform(df)).write(out)
    names = [row.hot_columns[0] for row in encoder.hot_names(df).collect()]
    assert (
        written.train.columns[1:]
        == written.test.columns[1:]
        == names
        == [f"city_{value}" for value in values]
    )
    assert all(
        row[names[row.id]] == sum(row[1:]) == 1 for row in written.test.collect()
    )


def test_sparse_one_hot_matches_dense(train, new_rows):
    sparse_df = (
        OneHotEncoder(["city"], "id", sparse=True).fit(train).transform(new_rows)
    )
    dense_df = OneHotEncoder(["city"], "id").fit(train).transform(new_rows).drop("flag")
    assert {row.id: list(row.city) for row in sparse_df.collect()} == {
        row.id: list(row[1:]) for row in dense_df.collect()
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("weight_of_evidence", 0.980829),
        ("smoothed_target", 0.458794),
        ("m_estimate", 0.68),
        ("prior_smoothed_mean", 0.68),
        ("category_mean", 0.75),
        ("james_stein", 0.580645),
    ],
)
def test_target_encodings_match_hand_computed_values(spark, name, expected):
    """The label is positive for 3 of the 4 rows in category "a" and for 4 of the 10 rows overall."""
    df = create_small_dataframe(
        spark,
        [(i, "ab"[i > 3], i in (0, 1, 2, 9)) for i in range(10)],
        "id bigint, c string, y boolean",
    )
    assert make_encoder(name, ["c"], "id", "y").fit_transform(
        df
    ).first().c == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("sum_contrast", [1, 0, 0, 1, -1, -1]),
        ("helmert_contrast", [-1, -1, 1, -1, 0, 2]),
        ("backward_difference", [-2 / 3, -1 / 3, 1 / 3, -1 / 3, 1 / 3, 2 / 3]),
    ],
)
def test_three_level_contrasts_match_standard_matrices(spark, name, expected):
    encoded_df = make_encoder(name, ["c"], "id", "y").fit_transform(
        create_small_dataframe(spark, enumerate("zam"), "id bigint, c string")
    )
    assert [value for row in encoded_df.collect() for value in row.c] == pytest.approx(
        expected
    )


def test_single_level_has_no_contrasts(train):
    encoded_df = make_encoder("backward_difference", ["city"], "id", "y").fit_transform(
        train.filter("city = 'Oslo'")
    )
    assert encoded_df.first().city == []


def test_indexer_stores_level_count_in_column_metadata(train, new_rows):
    indexed_df = CategoryIndexer(["city"], "id").fit(train).transform(new_rows)
    assert indexed_df.schema["city"].metadata == {"categorical": True, "n_levels": 6}
    assert {row.id: row.city for row in indexed_df.collect()} == {0: 3, 1: 6, 2: -1}


def test_rejects_multiple_encoders_for_same_column():
    with pytest.raises(ValueError, match="more than once"):
        MixedEncoder({"one_hot": ["city"], "ordinal": ["city"]}, "id", "y")


def test_each_encoder_writes_to_its_own_folder(spark, odd_dir, out):
    with pytest.raises(ValueError, match="Unknown encoder"):
        encode_all_columns(spark, odd_dir, out, encoder="hashing")
    assert not Path(out).exists()
    encode_all_columns(spark, odd_dir, out, encoder="one_hot")
    snapshot = snapshot_data_files(f"{out}/encoded/one_hot")
    encode_all_columns(spark, odd_dir, out, encoder="m_estimate")
    assert snapshot_data_files(f"{out}/encoded/one_hot") == snapshot
    assert (
        dict(TrainTestPair.read(spark, f"{out}/encoded/m_estimate").test.dtypes)[
            "destination"
        ]
        == "double"
    )
