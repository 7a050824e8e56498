"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is scored against every shard and assigned to the lowest-scoring one. A score does not depend on other
shards, so adding or upweighting a shard only moves records into it, and removing one only moves its own records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.cells import quoted_col
from foldwise.functions.seeded import DEFAULT_SEED, random_bits, uniform
from foldwise.operators.running import with_position
from foldwise.sources.workspace import materialize, overwrite_table

# Either a count of equally weighted shards or a mapping from shard ID to weight.
Shards = int | Mapping[int, float]


def shard_for_key(
    key: str | Column, shards: Shards, seed: int = DEFAULT_SEED
) -> Column:
    """Return the shard ID for a key. Keys are distributed in proportion to shard weights; null is a valid key."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            f"There must be a shard, and all weights must be positive and finite: {shards!r}"
        )
    # Cast to string so assignments stay stable when the key column is widened from int to bigint.
    key_str = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(shard: Column, weight: Column) -> Column:
        score = -F.log1p(-uniform(seed, key_str, shard)) / weight
        return F.struct(score.alias("time"), shard.alias("shard"))

    shard_ids = F.lit([int(shard) for shard in weights])
    shard_weights = F.lit([float(weight) for weight in weights.values()])
    return F.array_min(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(
    df: DataFrame, key: str, shards: Shards, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a consecutive zero-based index in pseudorandom order within the shard.

    Rows with equal keys share a shard and get adjacent slots. A shard does not need to fit in a single task.
    """
    sharded_df = df.select(
        F.struct(
            *(quoted_col(name) for name in df.drop("shard", "slot").columns)
        ).alias("record"),
        shard_for_key(key, shards, seed).alias("shard"),
        random_bits(seed, F.col(key).cast("string")).alias("lot"),
        F.monotonically_increasing_id().alias("row"),
    )
    indexed_df = with_position(materialize(sharded_df), ["lot", "row"], ["shard"])
    return indexed_df.select("record.*", "shard", F.col("position").alias("slot"))


def write_shards(
    df: DataFrame, key: str, shards: Shards, path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write each shard to the Parquet partition ``shard=<id>`` under ``path`` and return the written table."""
    return overwrite_table(
        df.withColumn("shard", shard_for_key(key, shards, seed)).hint(
            "rebalance", "shard"
        ),
        path,
        "shard",
    )


def plan_resharding(
    df: DataFrame,
    key: str,
    old_shards: Shards,
    new_shards: Shards,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``key``, ``from_shard`` and ``to_shard`` for the rows whose shard assignment would change."""
    assignments_df = df.select(
        key,
        shard_for_key(key, old_shards, seed).alias("from_shard"),
        shard_for_key(key, new_shards, seed).alias("to_shard"),
    )
    return assignments_df.filter(F.col("from_shard") != F.col("to_shard"))
