import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.operators.quantiles import (
    exact_medians,
    exact_quantiles,
    compute_order_statistics,
)
from foldwise.passengers.columns import CONTINUOUS_COLUMNS
from foldwise.plans.imputation import fill_with_approximate_medians
from foldwise.plans.profiling import (
    describe_numeric_columns,
    describe_numeric_columns_approx,
)
from foldwise.sources.pairs import TrainTestPair, read_passengers
from foldwise.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, to_records

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e300, 1e300)
        | st.floats(1, 1.0001)
        | st.sampled_from([0.0, -0.0, -1.0]),
        min_size=1,
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    df = create_small_dataframe(
        spark, [(value,) for value in [*values, None]], "x double"
    )
    tolerance = 1e-14 * max(map(abs, values))
    assert exact_quantiles(df, ["x"], PROBABILITIES)["x"] == pytest.approx(
        np.quantile(values, PROBABILITIES), abs=tolerance, rel=0
    )


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        ([-1e6 + step * math.ulp(1e6) for step in range(300)], "double"),
        ([2**62 + i for i in range(300)], "bigint"),
    ],
)
def test_order_statistics_distinguish_adjacent_values(spark, values, kind):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {kind}")
    order_stats = compute_order_statistics(
        df, {"x": F.col("x")}, lambda n_non_null: [0, 123, 124, n_non_null - 1]
    )["x"]
    assert order_stats.at_rank == {rank: values[rank] for rank in (0, 123, 124, 299)}


def test_all_null_column_has_no_median(spark):
    assert exact_medians(
        create_small_dataframe(spark, [(None, 2)], "x double, y int"), ["x", "y"]
    ) == {"x": None, "y": 2.0}


def assert_near_rank(values, estimate, probability):
    observed = values.dropna().to_numpy()
    assert estimate in observed
    assert (observed < estimate).mean() <= probability + 0.005
    assert (observed > estimate).mean() <= 1 - probability + 0.005


def test_approximate_quartiles_are_within_rank_error_bound(spark, medium_dir):
    passengers = read_passengers(spark, medium_dir).stacked().toArrow().to_pandas()
    approx_df = describe_numeric_columns_approx(spark, medium_dir)
    for row in to_records(approx_df):
        for name, probability in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            assert_near_rank(
                passengers[passengers.split == row["split"]][row["column_name"]],
                row[name],
                probability,
            )
    exact_df = describe_numeric_columns(spark, medium_dir)
    assert_same_rows(
        approx_df.drop("p25", "p50", "p75"), exact_df.drop("p25", "p50", "p75")
    )


def test_imputes_all_nulls_with_approximate_train_medians(spark, odd_dir, out):
    passengers = read_passengers(spark, odd_dir).stacked().toArrow().to_pandas()
    imputations = (
        fill_with_approximate_medians(spark, odd_dir, out).toArrow().to_pandas()
    )
    for name in CONTINUOUS_COLUMNS:
        column_imputations = imputations[imputations.column_name == name]
        assert len(column_imputations) == passengers[name].isna().sum()
        (median,) = column_imputations.filled_value.unique()
        assert_near_rank(passengers[passengers.split == "train"][name], median, 0.5)
    written_df = TrainTestPair.read(spark, f"{out}/filled_by_medians").stacked()
    assert written_df.dropna(subset=CONTINUOUS_COLUMNS).count() == len(passengers)
