import pytest
from pyspark.sql import functions as F

from foldwise.operators.lookup import lookup_join, measure_bytes
from tests.support import assert_same_rows, get_physical_plan, session_conf


@pytest.fixture
def skewed_rows(spark):
    """Return a skewed DataFrame where a third of the join keys are 7 and a third are null."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )


@pytest.fixture
def table(spark):
    return spark.range(-1, 20_000).selectExpr(
        "nullif(id, -1) AS k", "nullif(id % 5, 0) AS v"
    )


def reference_left_join(df, lookup_df):
    return df.join(lookup_df, df.k.eqNullSafe(lookup_df.k), "left").select(
        df.id, df.k, "v"
    )


def test_small_lookup_table_is_broadcast(skewed_rows, table):
    joined_df = lookup_join(skewed_rows, table, ["k"], spread_by="id")
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, reference_left_join(skewed_rows, table))


@pytest.mark.usefixtures("tight_limits")
def test_large_lookup_table_uses_sort_merge_join_without_partition_skew(
    spark, skewed_rows, table
):
    with session_conf(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = lookup_join(skewed_rows, table, ["k"], spread_by="id")
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)
    assert_same_rows(joined_df, reference_left_join(skewed_rows, table))


def test_measure_bytes_counts_full_size_of_nested_strings(spark):
    df = spark.range(10).selectExpr(
        "array(named_struct('text', repeat('x', 1000))) AS nested", "string(NULL) AS n"
    )
    assert 10_000 < measure_bytes(df) < 12_000
    assert measure_bytes(df.limit(0)) == 0
