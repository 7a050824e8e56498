"""Helpers for marker files and small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def signature(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return a metadata fingerprint of a file or directory, used to detect rewrites and appends."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return {
        "path": fs.makeQualified(hadoop_path).toString(),
        "bytes": summary.getLength(),
        "files": summary.getFileCount(),
        "modified": fs.getFileStatus(hadoop_path).getModificationTime(),
    }


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=1))


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted on application exit."""
    path = f"{parent}/foldwise-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under ``parent`` that is deleted when the context exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
