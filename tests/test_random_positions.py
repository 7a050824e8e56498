import pytest
from pyspark.sql import functions as F

from foldwise.operators.running import with_random_position
from foldwise.session import WINDOW_ROWS
from tests.support import session_conf


@pytest.mark.parametrize(
    ("label", "per_class"), [(None, False), ("y", False), ("y", True)]
)
def test_large_table_gets_same_positions_without_window(
    spark, capsys, label, per_class
):
    df = spark.range(900).selectExpr(
        "id", "pmod(hash(id), 97) AS lot", "nullif(id % 5, 4) > 0 AS y"
    )
    args = df, ["lot", "id"], F.col("lot") / 97, label
    expected = sorted(with_random_position(*args, per_class=per_class).collect())
    with session_conf(spark, {WINDOW_ROWS.key: 100}):
        actual_df = with_random_position(*args, per_class=per_class)
    actual_df.explain()
    assert "Window" not in capsys.readouterr().out
    assert actual_df.orderBy("id").collect() == expected
    assert (
        sorted(actual_df.filter("id < 50").sortWithinPartitions("y").collect())
        == expected[:50]
    )
