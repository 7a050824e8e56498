import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foldwise.operators.running import (
    with_position,
    with_random_position,
    with_running_totals,
)
from tests.support import assert_same_rows, get_physical_plan, session_conf

ORDER = ["x", "moment", "id"]


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    values = [None, -1.0, 0.0, 0.0, 1e300]
    data = [
        (i, rng.choice(["hot", "hot", None, f"g{i % 40}"]), rng.choice(values))
        for i in range(500)
    ]
    timestamp = F.timestamp_micros(F.col("id") * 7919 % 3000)
    return spark.createDataFrame(data, "id bigint, g string, x double").withColumn(
        "moment", timestamp
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("groups", [[], ["g"]])
def test_positions_match_window_functions(rows, groups):
    window = Window.partitionBy(*groups)
    expected = {
        "position": F.row_number().over(window.orderBy(ORDER)) - 1,
        "group_rows": F.count("*").over(window),
    }
    assert_same_rows(with_position(rows, ORDER, groups), rows.withColumns(expected))


@pytest.mark.parametrize(
    ("label", "per_class"),
    [(None, False), ("flag", False), ("flag", True), ("g", True)],
)
def test_hash_ordered_positions_match_window_functions(rows, label, per_class):
    hashed_df = rows.withColumns(
        {"share": F.pmod(F.xxhash64("id"), F.lit(100)) / 100, "flag": F.col("x") > 0}
    )
    label_columns = [label] if label else []
    order_by = ["share", "id"]
    window = Window.partitionBy(label_columns if per_class else [])
    position = F.row_number().over(window.orderBy(*label_columns, *order_by)) - 1
    expected_df = hashed_df.withColumns(
        {"position": position, "group_rows": F.count("*").over(window)}
    )
    assert_same_rows(
        with_random_position(
            hashed_df, order_by, F.col("share"), label, per_class=per_class
        ),
        expected_df,
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("combine", [F.sum, F.min])
def test_running_totals_match_window_functions(rows, combine):
    measure = F.nullif(F.col("id") * 37 % 101, F.lit(5))
    window = Window.partitionBy("g")
    preceding_window = window.orderBy(ORDER).rowsBetween(Window.unboundedPreceding, -1)
    expected = {
        "m_before": combine(measure).over(preceding_window),
        "m_total": combine(measure).over(window),
    }
    assert_same_rows(
        with_running_totals(rows, ORDER, ["g"], {"m": measure}, combine),
        rows.withColumns(expected),
    )


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_large_group_is_split_across_partitions(spark, groups):
    df = spark.range(200_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS g", "0 AS tied"
    )
    with session_conf(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        positions_df = with_position(df, ["tied", "id"], groups)
        assert "SinglePartition" not in get_physical_plan(positions_df)
        partition_sizes = (
            positions_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("position") >= 0))
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 0.2 * 200_000


def test_with_position_handles_empty_input(rows):
    assert (
        with_position(rows.limit(0), ORDER).count()
        == with_position(rows.limit(0), ORDER, ["g"]).count()
        == 0
    )
