"""Helpers for reading tables as streams and writing streams to fault-tolerant tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources.batch_tables import BatchTable, KeyedTable
from foldwise.sources.tables import SCHEMAS, create_small_dataframe, get_table_path
from foldwise.sources.workspace import temporary_table

BatchHandler = Callable[[DataFrame, int], None]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_IS_NEW_COLUMN = "_is_new"
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query processes all available files and stops, which
    suits a scheduled job. With one, it keeps polling for new files.
    """

    files_per_batch: int = 1000
    interval: str | None = None


@dataclass(frozen=True)
class MergeableAggregates:
    """Aliased aggregate expressions, grouped by how their results are merged across micro-batches."""

    sums: Sequence[Column] = ()
    minima: Sequence[Column] = ()
    maxima: Sequence[Column] = ()


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger: Pace
) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", trigger.files_per_batch
    )
    # By default, Spark ignores files with a timestamp more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # Spark can stream a single-file table only if its path is a glob pattern.
    return reader.parquet(get_table_path(data_dir, f"{{{table_name}}}"))


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    folder: str,
    trigger: Pace,
    mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart.

    Each batch is materialized first, so its state is committed regardless of how often ``handler`` reads it.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(batch_df) as materialized:
            handler(materialized, batch_id)

    _run_query(stream, materialize_and_handle, folder, trigger, mode)


def run_deduplicated_stream(
    stream: DataFrame,
    dedup_keys: Sequence[str],
    handler: BatchHandler,
    folder: str,
    trigger: Pace,
) -> None:
    """Like ``run_stream``, but emit each row only on first arrival. Rows sharing ``dedup_keys`` must be identical.

    Streaming ``dropDuplicates`` shuffles every row, so a hot key would overload one task. Aggregations combine
    duplicates before the shuffle. The state holds only each key and the timestamps of the first and last
    micro-batch that contained it. A batch's timestamp is fixed, even on replay, so equal timestamps mark a new key.
    """
    grouped_by_key = stream.select(
        *dedup_keys, F.current_timestamp().alias("_batch_time")
    ).groupBy(*dedup_keys)
    new_keys = grouped_by_key.agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias(_IS_NEW_COLUMN)
    ).filter(_IS_NEW_COLUMN)

    def handle_new_rows(rows_and_keys: DataFrame, batch_id: int) -> None:
        first_values = (
            F.first(name, ignorenulls=True).alias(name)
            for name in rows_and_keys.columns
            if name not in dedup_keys
        )
        with temporary_table(
            rows_and_keys.groupBy(*dedup_keys)
            .agg(*first_values)
            .filter(_IS_NEW_COLUMN)
            .select(stream.columns)
        ) as new_rows:
            handler(new_rows, batch_id)

    _run_query(
        stream.unionByName(new_keys, allowMissingColumns=True),
        handle_new_rows,
        folder,
        trigger,
        "update",
    )


def aggregate_deduplicated_stream(
    stream: DataFrame,
    dedup_keys: Sequence[str],
    group_keys: Sequence[str],
    aggregates: MergeableAggregates,
    folder: str,
    trigger: Pace,
) -> DataFrame:
    """Incrementally aggregate the deduplicated stream into a table with one row per group, and return the table.

    Each micro-batch reads only the buckets of groups that have new rows, and upserts only those groups.
    The ``group_keys`` columns must not contain nulls.
    """
    spark = stream.sparkSession
    agg_exprs = [*aggregates.sums, *aggregates.minima, *aggregates.maxima]
    schema = stream.groupBy(*group_keys).agg(*agg_exprs).schema
    merge_fns = (
        [F.sum] * len(aggregates.sums)
        + [F.min] * len(aggregates.minima)
        + [F.max] * len(aggregates.maxima)
    )
    merge_exprs = [
        merge_fn(name).alias(name)
        for merge_fn, name in zip(merge_fns, schema.names[len(group_keys) :])
    ]
    table = KeyedTable(spark, folder, schema, group_keys, bucket_by=group_keys)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = table.read_matching(batch_df.select(*group_keys), before=batch_id)
        table.upsert(
            batch_df.groupBy(*group_keys)
            .agg(*agg_exprs)
            .unionByName(existing)
            .groupBy(*group_keys)
            .agg(*merge_exprs),
            batch_id,
        )

    run_deduplicated_stream(stream, dedup_keys, merge_batch, folder, trigger)
    return table.read()


def append_stream(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    trigger: Pace,
) -> DataFrame:
    """Transform each micro-batch of a stateless stream, append the result exactly once, and return the table."""
    spark = stream.sparkSession
    table = BatchTable(
        spark,
        folder,
        transform(create_small_dataframe(spark, [], stream.schema)).schema,
    )
    _run_query(
        stream,
        lambda batch_df, batch_id: table.append(transform(batch_df), batch_id),
        folder,
        trigger,
        "append",
    )
    return table.read()


def upsert_stream(
    aggregated_stream: DataFrame, keys: Sequence[str], folder: str, trigger: Pace
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregation on each micro-batch, and return the table."""
    table = KeyedTable(
        aggregated_stream.sparkSession, folder, aggregated_stream.schema, keys
    )
    run_stream(aggregated_stream, table.upsert, folder, trigger, mode="update")
    return table.read()


def _run_query(
    stream: DataFrame, handler: BatchHandler, folder: str, trigger: Pace, mode: str
) -> None:
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .trigger(**trigger_options)
    )
    with _start_lock, _default_to_rocksdb(stream.sparkSession):
        query = writer.option("checkpointLocation", f"{folder}/_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store provider to RocksDB, unless the session already configures one.

    Late data is always accepted, so there is no watermark and in-memory state would outgrow the executor heap.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
