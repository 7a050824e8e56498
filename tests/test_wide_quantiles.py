import numpy as np
from pyspark.sql import functions as F

from foldwise.operators.quantiles import _unpivot_with_counts, exact_medians


def test_unpivot_pre_aggregates_duplicate_values_in_wide_table(spark):
    indicators = [F.expr(f"double(id % 40 = {i})") for i in range(40)]
    value_counts_df = _unpivot_with_counts(spark.range(0, 4000, 1, 1), indicators)
    assert value_counts_df.agg(F.count("*"), F.sum("n_rows")).first() == (
        2 * 40,
        4000 * 40,
    )


def test_medians_of_a_wide_table_are_exact(spark):
    column_exprs = [f"nullif(hash(id) % {2 + i**3}, 1) / 7 AS c{i}" for i in range(40)]
    wide_df = spark.range(0, 1000, 1, 3).selectExpr(
        *column_exprs, "double(NULL) AS empty"
    )
    medians = exact_medians(wide_df, wide_df.columns)
    pandas_df = wide_df.toArrow().to_pandas()
    assert medians.pop("empty") is None
    np.testing.assert_allclose(
        list(medians.values()), pandas_df[list(medians)].median(), rtol=1e-12
    )
