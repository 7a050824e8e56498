"""Parquet tables written in numbered batches for exactly-once appends and upserts.

Each batch is a ``batch=<n>`` partition that becomes visible once its commit marker is written, so an
interrupted write is never read and is safe to retry. Committed batches are never modified or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from foldwise.sources import files
from foldwise.sources.tables import create_small_dataframe
from foldwise.sources.workspace import get_overwrite_writer

N_BUCKETS = 32

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class BatchTable:
    """A table that supports idempotent appends and full overwrites.

    With ``bucket_by``, each batch is hash-partitioned on those columns so that lookups can prune partitions.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    bucket_by: Sequence[str] = field(default=(), kw_only=True)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, unless the batch is already committed."""
        self._commit(df, batch_id, _CHANGES)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the table contents with ``df``, unless the batch is already committed."""
        self._commit(df, batch_id, _SNAPSHOT)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID ``before``."""
        return self._scan(self._live_batches(before)).drop("batch")

    def read_matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows that match a key in ``keys_df``, which must have the ``bucket_by`` columns."""
        return self._scan(self._live_batches(before), keys_df).drop("batch")

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self._markers(), default=-1) + 1

    def _markers(self) -> dict[int, str]:
        marker_parts = (
            name.split(".")
            for name in files.list_directory(self.spark, f"{self.folder}/_batches")
        )
        return {int(batch_id): kind for batch_id, kind in marker_parts}

    def _live_batches(self, before: int | None = None) -> list[int]:
        markers = {
            batch_id: kind
            for batch_id, kind in self._markers().items()
            if before is None or batch_id < before
        }
        last_snapshot = max(
            (batch_id for batch_id in markers if markers[batch_id] == _SNAPSHOT),
            default=0,
        )
        return sorted(batch_id for batch_id in markers if batch_id >= last_snapshot)

    def _commit(self, df: DataFrame, batch_id: int, kind: str) -> None:
        if batch_id not in self._markers():
            df = df.select(self.schema.names)
            partition_by = ["bucket"] if self.bucket_by else None
            df = (
                df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
                if partition_by
                else df
            )
            get_overwrite_writer(df, f"{self.folder}/batch={batch_id}").save(
                format="parquet", partitionBy=partition_by
            )
            files.write_text(self.spark, f"{self.folder}/_batches/{batch_id}.{kind}")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), N_BUCKETS)

    def _scan(
        self, batch_ids: Sequence[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField("bucket", LongType())])
        )
        df = reader.option("basePath", self.folder).parquet(
            *(f"{self.folder}/batch={i}" for i in batch_ids)
        )
        if keys_df is not None:
            (buckets,) = keys_df.agg(F.collect_set(self._bucket())).first()
            df = df.filter(F.col("bucket").isin(buckets)).join(
                keys_df.distinct(), keys_df.columns, "left_semi"
            )
        return df.select(schema.names)


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A merge-on-read table that returns one row per key, taken from the latest batch containing that key.

    An upsert writes only the changed rows. Once there are ``max_batches`` live batches, it compacts the
    table into a snapshot instead, so that reads do not slow down over time.
    """

    keys: Sequence[str]
    max_batches: int = 16

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Update existing keys and insert new ones. Keys must be unique within ``df``."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        prior_batch_ids = self._live_batches(before=batch_id)
        if len(prior_batch_ids) < self.max_batches:
            self.append(df, batch_id)
        else:
            changes_df = df.select(*self.schema.names, F.lit(batch_id).alias("batch"))
            self.replace(
                self._latest(self._scan(prior_batch_ids).unionByName(changes_df)),
                batch_id,
            )

    def read(self, before: int | None = None) -> DataFrame:
        batch_ids = self._live_batches(before)
        versions_df = self._scan(batch_ids)
        return (
            self._latest(versions_df)
            if len(batch_ids) > 1
            else versions_df.drop("batch")
        )

    def read_matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        return self._latest(self._scan(self._live_batches(before), keys_df))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest_df = versions_df.groupBy(*self.keys).agg(
            *(F.max_by(name, "batch").alias(name) for name in value_cols)
        )
        return latest_df.select(self.schema.names)
