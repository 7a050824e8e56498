from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.sources import files
from foldwise.sources.batch_tables import BatchTable, KeyedTable
from foldwise.sources.pairs import TrainTestPair
from foldwise.sources.tables import create_small_dataframe
from foldwise.sources.workspace import (
    materialize,
    materialize_result,
    resolve_output_folder,
    get_shared_folder,
    overwrite_table,
    temporary_folder,
)

SCHEMA = "k string, v int"


def content(table):
    return sorted(map(tuple, table.read().collect()))


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_intermediate_tables_and_default_outputs_use_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert shared_folder in resolve_output_folder(spark, None)
    with temporary_folder(spark) as temp_folder:
        assert shared_folder in temp_folder and files.exists(spark, temp_folder)
    assert not files.exists(spark, temp_folder) and files.exists(spark, shared_folder)


def test_materialize_result_cleans_up_intermediate_files(spark):
    intermediate_files = []

    def compute():
        pair = TrainTestPair(spark.range(2), spark.range(3)).materialized()
        intermediate_files.extend(pair.stacked().inputFiles())
        return pair.stacked()

    assert materialize_result(spark, compute).count() == 5
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_overwrite_replaces_only_table_folders(spark, tmp_path):
    user_file = tmp_path / "train.csv"
    user_file.write_text("id\n1\n")
    df = spark.range(3).withColumn("odd", F.col("id") % 2)
    with pytest.raises(FileExistsError):
        overwrite_table(df, str(tmp_path))
    with pytest.raises(FileExistsError):
        TrainTestPair(df, df).write_csv(str(tmp_path))
    assert user_file.read_text() == "id\n1\n"
    overwrite_table(df, f"{tmp_path}/table", partition_by="odd")
    assert (
        overwrite_table(df.limit(1), f"{tmp_path}/table", partition_by="odd").count()
        == 1
    )


def test_batch_append_is_idempotent(spark, out):
    table = BatchTable(spark, out, StructType.fromDDL(SCHEMA))
    assert content(table) == []
    for batch_id in (0, 1, 1):
        table.append(create_small_dataframe(spark, [("a", batch_id)], SCHEMA), batch_id)
    assert content(table) == [("a", 0), ("a", 1)]
    table.replace(create_small_dataframe(spark, [("b", 2)], SCHEMA), 2)
    assert content(table) == [("b", 2)] and table.read(before=2).count() == 2


def test_upsert_keeps_latest_row_per_key_and_compacts_batches(spark, out):
    table = KeyedTable(spark, out, StructType.fromDDL(SCHEMA), ["k"], max_batches=2)
    for rows in ([("a", 1), ("b", 1)], [("b", 2)], [("c", 3)], [("a", None)]):
        table.upsert(create_small_dataframe(spark, rows, SCHEMA))
    assert content(table) == [("a", None), ("b", 2), ("c", 3)]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_failed_upsert_leaves_table_unchanged(spark, out):
    table = KeyedTable(spark, out, StructType.fromDDL(SCHEMA), ["k"])
    df = create_small_dataframe(spark, [("a", 1)], SCHEMA)
    table.upsert(df)
    with pytest.raises(PySparkException):
        table.upsert(df.withColumn("v", F.raise_error("stopped").cast("int")))
    df.withColumn("v", F.lit(9)).write.mode("overwrite").parquet(f"{out}/batch=1")
    assert content(table) == [("a", 1)]
    table.upsert(df.withColumn("v", F.lit(2)))
    assert content(table) == [("a", 2)]
