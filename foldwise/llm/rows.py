"""Helpers for row-by-row processing within tasks, such as parsing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CONVERSION_BATCH_SIZE = 512


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of dicts, converting to and from Arrow in small batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _CONVERSION_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), _CONVERSION_BATCH_SIZE)
        )
        for output_rows in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()),
            _CONVERSION_BATCH_SIZE,
        ):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def repartition_work_items(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive-to-process rows, which AQE would otherwise coalesce into a single task."""
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys)
