"""Directories on shared storage for intermediate tables and job outputs.

Reused intermediate results are materialized under ``spark.checkpoint.dir`` so that they
survive executor loss.
"""

from __future__ import annotations

import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from foldwise.sources import files

log = logging.getLogger(__name__)

# Matches part files, partition directories, and the marker and temporary files created by a write.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=|_|\.")

_scratch_roots: dict[tuple[str, str], str] = {}
_lock = threading.RLock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="foldwise-"))
            folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def _new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the active scratch scope, or else in a directory deleted on application exit."""
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    with _lock:
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = files.make_temporary_folder(
                spark, shared_folder
            )
    return f"{_scratch_scope.get() or _scratch_roots[cache_key]}/{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory on shared storage."""
    return files.temporary_folder(spark, get_shared_folder(spark))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new output path on shared storage."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    folder = f"{get_shared_folder(spark)}/foldwise-output/{uuid.uuid4().hex}"
    log.info("Writing to %s", folder)
    return folder


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites ``path``. Raise if the path contains anything other than Spark output."""
    unexpected = [
        name
        for name in files.list_directory(df.sparkSession, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not a table that Spark wrote, as it holds {unexpected[0]!r}"
        )
    return df.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static"
    )


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    get_overwrite_writer(df, path).save(format="parquet", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back to truncate its lineage. Column pruning still applies."""
    path = _new_scratch_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose materialized tables are deleted on exit."""
    with temporary_folder(spark) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    path = _new_scratch_path(spark)
    with scratch_scope(spark):
        return overwrite_table(compute(), path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    with _lock:
        folder = get_shared_folder(df.sparkSession)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return df.checkpoint()


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` until the context exits, so that loops and streams do not accumulate scratch tables."""
    with temporary_folder(df.sparkSession) as folder:
        yield overwrite_table(df, f"{folder}/rows")
