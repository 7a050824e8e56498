"""Many-to-one joins that handle skewed join keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from foldwise.session import BROADCAST_BYTES

# Minimum fraction of rows for a key to count as hot. This caps the number of hot keys at 1 / HOT_KEY_SHARE.
HOT_KEY_SHARE = 0.001
_WORD_BYTES = 8


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("bigint")
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, item: acc + _value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + 2 * _WORD_BYTES


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, which compressed file sizes would understate."""
    return sum(
        (_value_bytes(F.col(field.name), field.dataType) for field in df.schema),
        F.lit(2 * _WORD_BYTES),
    )


def measure_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate its in-memory size in bytes."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, Column],
    *,
    spread_by: str,
    table_bytes: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` using null-safe equality, adding the lookup table's non-key columns.

    A lookup table within the broadcast threshold is broadcast in full. Otherwise, only its hot-key entries are
    broadcast, and hot-key rows are salted in the shuffle join used for the other keys to avoid skewed tasks.

    Args:
        lookup_df: Lookup table with unique join keys. It is read multiple times, so it should be materialized.
        on: Join key columns of ``lookup_df``, or a mapping from each one to an expression over ``df``.
        spread_by: Column of ``df`` used to derive the salt. It should vary within a join key.
        table_bytes: In-memory size of ``lookup_df``, if already measured.
        key_source: DataFrame used to detect hot keys, with the same join keys as ``df`` but cheaper to scan.
    """
    key_exprs = (
        dict(on) if isinstance(on, Mapping) else {name: F.col(name) for name in on}
    )
    value_columns = [name for name in lookup_df.columns if name not in key_exprs]
    join_keys = {f"_key_{name}": key for name, key in key_exprs.items()}
    lookup_df = lookup_df.select(*key_exprs, *value_columns).toDF(
        *join_keys, *value_columns
    )

    if table_bytes is None:
        table_bytes = measure_bytes(lookup_df)
    if table_bytes <= BROADCAST_BYTES.of(df.sparkSession):
        return _null_safe_left_join(df, F.broadcast(lookup_df), join_keys)

    key_hash = F.xxhash64(*join_keys.values())
    hashes_df = (df if key_source is None else key_source).select(key_hash.alias("key"))
    hot_key_hashes = hashes_df.freqItems(["key"], HOT_KEY_SHARE).first()[0]
    salt = F.when(key_hash.isin(hot_key_hashes), F.xxhash64(spread_by)).otherwise(0)
    is_hot_key = F.xxhash64(*join_keys).isin(hot_key_hashes)
    # A constant salt on the lookup side would be optimized into a filter and no longer act as a shuffle key.
    salted_lookup_df = lookup_df.withColumn("_salt", is_hot_key.cast("bigint"))
    hot_lookup_df = lookup_df.filter(is_hot_key).toDF(
        *join_keys, *(f"_hot_{name}" for name in value_columns)
    )

    joined_df = _null_safe_left_join(
        df, salted_lookup_df.hint("merge"), {**join_keys, "_salt": salt}
    )
    joined_df = _null_safe_left_join(joined_df, F.broadcast(hot_lookup_df), join_keys)
    coalesced_values = {
        name: F.coalesce(f"_hot_{name}", name) for name in value_columns
    }
    return joined_df.withColumns(coalesced_values).drop(
        *(f"_hot_{name}" for name in value_columns)
    )


def _null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    return df.join(
        lookup_df,
        [key.eqNullSafe(F.col(name)) for name, key in join_keys.items()],
        "left",
    ).drop(*join_keys)
