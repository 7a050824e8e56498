from foldwise.operators.folds import with_nested_folds
from foldwise.session import WINDOW_ROWS
from tests.support import session_conf


def test_large_table_gets_same_nested_folds_without_hash_column(spark, capsys):
    df = spark.range(500).selectExpr("id", "id % 3 = 0 AS y")
    with session_conf(spark, {WINDOW_ROWS.key: 100}):
        actual_df = with_nested_folds(df, "id", "y")
    actual_df.explain()
    assert any(
        "Sort [" in line and "md5(" in line
        for line in capsys.readouterr().out.splitlines()
    )
    assert sorted(actual_df.collect()) == sorted(
        with_nested_folds(df, "id", "y").collect()
    )
