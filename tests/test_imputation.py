import numpy as np
import pytest
from pyspark.sql import functions as F
from foldwise.passengers.columns import FEATURES
from foldwise.plans.imputation import (
    fill_placeholders_and_medians,
    impute_by_fold_means,
    impute_by_rules,
    impute_iteratively_by_modes,
)
from foldwise.plans.profiling import compare_imputation_correlations
from foldwise.sources.pairs import TrainTestPair, read_passengers
from tests.support import by_key, write_tables


@pytest.fixture(scope="module")
def truth(spark):
    """Return ground-truth data where ``size`` is a noisy function of ``kind`` and ``flag`` is derived from ``size``."""
    df = spark.range(600).selectExpr(
        "id", "chr(97 + id % 3) AS kind", "id % 3 * 10 + id * 7 % 11 / 4 AS size"
    )
    return df.selectExpr("*", "size > 11 AS flag", "int(id % 4) AS full")


@pytest.fixture(scope="module")
def masked(truth):
    null_intervals = {"kind": 7, "size": 8, "flag": 5}
    return truth.withColumns(
        {
            name: F.when(F.col("id") % step != 0, F.col(name))
            for name, step in null_intervals.items()
        }
    )


def test_rule_imputation_with_keep_known_preserves_rows_and_non_null_values(
    spark, odd_dir
):
    imputed = by_key(
        impute_by_rules(spark, odd_dir, keep_known=True), "split", "row_id"
    )
    for key, row in by_key(
        read_passengers(spark, odd_dir).stacked(), "split", "row_id"
    ).items():
        assert all(row[name] in (None, imputed[key][name]) for name in FEATURES)


def test_imputes_test_split_with_train_medians(spark, tmp_path):
    train = [{"row_id": i, "age": age} for i, age in enumerate([10.0, 20.0, None])]
    test = [{"row_id": i, "age": age} for i, age in enumerate([70.0, None])]
    data_dir = write_tables(
        tmp_path, {"passengers_train": train, "passengers_test": test}
    )
    imputed = by_key(
        fill_placeholders_and_medians(spark, data_dir, train_medians=True),
        "split",
        "row_id",
    )
    assert imputed["test", 1]["age"] == imputed["train", 2]["age"] == 15.0


def test_imputed_mode_can_change_after_other_columns_are_imputed(spark, tmp_path, out):
    observed = [("Earth", "G")] * 3 + [("Earth", "F")] * 3 + [("Mars", "F")] * 4
    rows = [
        {"row_id": i, "home_planet": p, "cabin_deck": d}
        for i, (p, d) in enumerate([(None, None), *observed])
    ]
    imputations_df = impute_iteratively_by_modes(
        spark, write_tables(tmp_path, {"passengers_train": rows}), out
    )
    imputed = {
        row.column_name: tuple(row[2:])
        for row in imputations_df.filter("row_id = 0").collect()
    }
    assert (imputed["home_planet"], imputed["cabin_deck"], imputed["vip"]) == (
        ("Mars", 2),
        ("F", 1),
        ("Missing_vip", 0),
    )
    changes_df = spark.read.parquet(f"{out}/reports/mode_changes").filter(
        "column_name = 'home_planet'"
    )
    assert {row.round_no: row.change for row in changes_df.collect()} == {
        2: 1.0,
        3: 0.0,
        4: 0.0,
        5: 0.0,
    }


def test_fold_mean_imputation_clips_only_imputed_values(spark, tmp_path, out):
    rows = [{"row_id": i, "spa": spa} for i, spa in enumerate([-5.0, -1.0, -3.0, None])]
    impute_by_fold_means(
        spark,
        write_tables(tmp_path, {"passengers_train": rows, "passengers_test": rows}),
        out,
    )
    written_df = TrainTestPair.read(spark, f"{out}/filled_by_fold_means").train.orderBy(
        "row_id"
    )
    assert [row.spa for row in written_df.collect()] == [-5.0, -1.0, -3.0, 0.0]


def test_median_imputation_weakens_perfect_correlation(spark, tmp_path):
    values = [(20.0, 0.0), (30.0, 10.0), (40.0, 20.0), (70.0, None)]
    rows = [
        {"row_id": i, "age": age, "spa": spa} for i, (age, spa) in enumerate(values)
    ]
    data_dir = write_tables(
        tmp_path, {"passengers_train": rows, "passengers_test": rows}
    )
    correlations = by_key(
        compare_imputation_correlations(spark, data_dir),
        "split",
        "column_name",
        "other_column",
    )
    assert list(correlations["train", "age", "spa"].values())[3:] == pytest.approx(
        [3, 1, 4, 7**-0.5]
    )
