import numpy as np
import pytest

from foldwise.learning.binning import Binning
from foldwise.sources.tables import create_small_dataframe

pytestmark = pytest.mark.training


def test_each_category_gets_own_bin_and_unseen_or_missing_values_map_to_zero(spark):
    train_df = spark.range(100).selectExpr(
        "if(id < 99, string(id % 2 = 0), 'rare') AS c", "2000 + id % 4 AS year"
    )
    binning = Binning.fit(train_df, ["c", "year"])
    assert binning.edges["year"] == [2000, 2001, 2002, 2003]
    new_rows = [
        ("false", 1999.0),
        ("true", 2000.0),
        ("rare", 2000.5),
        ("unseen", 3000.0),
        (None, float("nan")),
    ]
    binned_df = binning.transform(
        create_small_dataframe(spark, new_rows, "c string, year double")
    )
    assert binned_df.collect() == [(1, 1), (3, 1), (2, 2), (0, 5), (0, 0)]
