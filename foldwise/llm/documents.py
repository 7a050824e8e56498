"""Helpers for partitioning documents across tasks and joining decisions back to their rows."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.lookup import lookup_join
from foldwise.session import ConfigLimit
from foldwise.sources.workspace import materialize

# Target number of text bytes that a task holds in memory at once.
BLOCK_BYTES = ConfigLimit("spark.foldwise.llm.blockBytes", 4 << 20)
# Ids may be null or duplicated, so rows use a composite key of id and text hash.
ROW_KEY = ("doc_id", "text_hash")

_ROW_OVERHEAD = 32


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _row_bytes() -> Column:
    return F.octet_length("text") + _ROW_OVERHEAD


def estimate_block_count(documents: DataFrame) -> int:
    """Estimate the number of blocks from the total text size."""
    total_bytes = select_texts(documents).agg(F.sum(_row_bytes())).first()[0] or 1
    return ceil(total_bytes / BLOCK_BYTES.of(documents.sparkSession))


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned by id into ``count`` blocks of about ``BLOCK_BYTES``.

    ``rows`` has ``block``, ``doc_id``, ``text_hash`` and ``text`` and is partitioned by block. Sources and duplicate
    groups are spread across all blocks. Assignment is deterministic, so a retried task sees the same blocks.
    """

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, documents: DataFrame, blocks_per_task: int = 12) -> DocumentBlocks:
        spark = documents.sparkSession
        df = select_texts(documents).withColumn("text_hash", text_hash())
        block_bytes = BLOCK_BYTES.of(spark)
        stats_by_id = df.groupBy("doc_id").agg(
            F.sum(_row_bytes()).alias("bytes"), F.count("*").alias("rows")
        )
        total_bytes, max_duplicate_id_bytes = stats_by_id.agg(
            F.sum("bytes"), F.max(F.when(F.col("rows") > 1, F.col("bytes")))
        ).first()
        n_blocks = ceil((total_bytes or 1) / block_bytes)
        if (max_duplicate_id_bytes or 0) > block_bytes:
            # A skewed id would overflow its block. Hash row ids instead, which are stable only once materialized.
            df = materialize(
                df.withColumn(
                    "block",
                    F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_blocks),
                )
            )
        else:
            df = df.withColumn("block", F.pmod(F.xxhash64("doc_id"), n_blocks))
        parallelism = spark.sparkContext.defaultParallelism
        return cls(
            df.repartition(
                parallelism * ceil(n_blocks / (parallelism * blocks_per_task)), "block"
            ),
            n_blocks,
        )


def join_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left-join ``decisions`` to the documents, nesting each original row in a ``document`` struct.

    ``decisions`` must be unique on ``ROW_KEY``. The struct prevents column name collisions.
    """
    keyed_documents = documents.select(
        F.struct("*").alias("document"),
        F.col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
        F.spark_partition_id().alias("part"),
    )
    return lookup_join(
        keyed_documents, materialize(decisions), ROW_KEY, spread_by="part"
    ).drop("part")
