import math

import pytest
from pyspark.sql import functions as F

from foldwise.operators import folds
from foldwise.plans import splits
from tests.support import assert_same_rows, write_tables

RANDOM_SPLITS = [
    splits.shuffled_folds,
    splits.stable_folds_approx,
    splits.stratified_shuffled_folds,
    splits.stratified_holdout,
    splits.stratified_sample_ladder,
]
N_ROWS = 4003
PASSENGERS = [
    {"row_id": 3 * i, "group_size": 1, "transported": i % 10 < 3} for i in range(N_ROWS)
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("folds"), {"passengers_train": PASSENGERS}
    )


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values("row_id", ignore_index=True)


def compute_adjacent_same_fold_rate(pdf):
    return (pdf.fold.diff() == 0).mean()


def test_shuffled_folds_have_exact_sizes(spark, data_dir):
    pdf = to_sorted_pandas(splits.shuffled_folds(spark, data_dir))
    assert pdf.groupby("fold").size().tolist() == [401] * 3 + [400] * 7
    assert 0.05 < compute_adjacent_same_fold_rate(pdf) < 0.15


def test_stable_folds_are_roughly_balanced_and_independent_of_other_rows(
    spark, data_dir, tmp_path
):
    pdf = to_sorted_pandas(splits.stable_folds_approx(spark, data_dir))
    assert (
        abs(pdf.groupby("fold").size() - N_ROWS / 10) <= 1.5 * math.sqrt(N_ROWS) + 1
    ).all()
    assert 0.05 < compute_adjacent_same_fold_rate(pdf) < 0.15
    subset_df = splits.stable_folds_approx(
        spark, write_tables(tmp_path, {"passengers_train": PASSENGERS[::7]})
    )
    assert to_sorted_pandas(subset_df).fold.tolist() == pdf.fold[::7].tolist()


def test_stratified_folds_are_balanced_overall_and_by_label(spark, data_dir):
    pdf = to_sorted_pandas(splits.stratified_shuffled_folds(spark, data_dir))
    for subset in (pdf, pdf[pdf.transported], pdf[~pdf.transported]):
        sizes = subset.groupby("fold").size()
        assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1
        assert 0.13 < compute_adjacent_same_fold_rate(subset) < 0.27


def test_holdout_is_exact_stratified_20_percent(spark, data_dir):
    pdf = to_sorted_pandas(splits.stratified_holdout(spark, data_dir))
    is_holdout = pdf.subset == "validation"
    assert is_holdout.sum() == 801
    assert abs(pdf.transported[is_holdout].sum() - 801 * pdf.transported.mean()) < 1
    assert 0.15 < is_holdout[: N_ROWS // 2].mean() < 0.25


@pytest.mark.parametrize(
    ("factor", "sizes"), [(2, [128, 256, 512, 1024, 2048]), (10, [0, 1, 10, 100, 1000])]
)
def test_rung_samples_are_nested_and_stratified(spark, data_dir, factor, sizes):
    pdf = to_sorted_pandas(
        splits.stratified_sample_ladder(spark, data_dir, factor=factor)
    )
    for rung, size in enumerate(sizes):
        sample = pdf[pdf.first_rung <= rung]
        assert len(sample) == size
        assert abs(sample.transported.sum() - size * pdf.transported.mean()) < 1


@pytest.mark.parametrize("job", RANDOM_SPLITS, ids=lambda job: job.__name__)
def test_split_depends_on_seed_but_not_file_layout(spark, data_dir, tmp_path, job):
    for part in range(3):
        write_tables(tmp_path, {"passengers_train": PASSENGERS[part::3][::-1]}, part)
    pdf = to_sorted_pandas(job(spark, data_dir))
    assert pdf.equals(to_sorted_pandas(job(spark, str(tmp_path))))
    assert not pdf.equals(to_sorted_pandas(job(spark, data_dir, seed=43)))


def test_systematic_sampling_does_not_overflow_on_large_tables(spark):
    n_rows, size = 10**13 + 7, 2**41
    positions_df = spark.range(n_rows - 50, n_rows).toDF("position")
    sampled_positions = [
        p
        for p in range(n_rows - 50, n_rows)
        if (p + 1) * size // n_rows > p * size // n_rows
    ]
    expected_df = positions_df.filter(F.col("position").isin(sampled_positions))
    assert_same_rows(
        positions_df.filter(folds.in_systematic_sample(size, n_rows)), expected_df
    )


@pytest.mark.parametrize("factor", [1, 2.0, "2", True])
def test_rejects_invalid_growth_factor(factor):
    with pytest.raises(ValueError, match="growth factor"):
        folds.get_rung_sample_sizes(1000, factor=factor)


def test_rung_sample_sizes_end_at_power_of_growth_factor():
    assert folds.get_rung_sample_sizes(1000) == [32, 64, 128, 256, 512]
    assert folds.get_rung_sample_sizes(243, 2, 3) == [81, 243]
    assert folds.get_rung_sample_sizes(0) == [0] * 5
