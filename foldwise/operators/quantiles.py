"""Exact quantiles without sorting or shuffling the values.

Spark's ``median`` and ``percentile`` collect every distinct value of a column in one task. This module builds
a histogram with logarithmic buckets, and each further scan splits only the buckets that contain a target
rank, until they contain a single distinct value. Most columns converge in one to three scans, and all within
six. Only bucket counts leave the executors, and their number does not grow with the table.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Each scan uses 2 ** bits buckets per power of two. The last scan groups by the exact value.
_RESOLUTION_BITS = (5, 15, 25, 35, 45, None)
# Above this many columns (e.g. indicator columns), tasks pre-aggregate value counts before unpivoting.
_MAX_EXPLODED_COLUMNS = 32


@dataclass
class OrderStatistics:
    """A column's non-null count and its values at selected zero-based ranks."""

    n_known: int = 0
    at_rank: dict[int, float] = field(default_factory=dict)


@dataclass(frozen=True)
class _Bucket:
    number: int | None
    low: float
    high: float
    n_rows: int
    first_rank: int


def compute_order_statistics(
    df: DataFrame,
    values: Mapping[str, Column],
    get_target_ranks: Callable[[int], Iterable[int]],
    rank_tolerance: float = 0.0,
) -> dict[str, OrderStatistics]:
    """Find the values at the given ranks for several columns at once, ignoring nulls.

    Args:
        values: Finite numeric expressions of the same type, keyed by name.
        get_target_ranks: Returns the ranks to find, given a column's non-null count.
        rank_tolerance: How far a value's rank may exceed the target, as a fraction of the rows. For any
            tolerance, the result is independent of how ``df`` is partitioned.
    """
    stats_by_column = {name: OrderStatistics() for name in values}
    pending_ranks: dict[str, list[int]] = {}
    pending_buckets: dict[str, list[_Bucket]] = {}
    pending_exprs = dict(values)
    for bits in _RESOLUTION_BITS:
        if not pending_exprs:
            break
        histograms = _count_buckets(df, pending_exprs, bits)
        pending_exprs = {}
        for name, histogram in histograms.items():
            stats = stats_by_column[name]
            if name not in pending_ranks:
                stats.n_known = sum(row.n_rows for row in histogram)
                pending_ranks[name] = [
                    rank
                    for rank in get_target_ranks(stats.n_known)
                    if rank < stats.n_known
                ]
            buckets = _rank_buckets(histogram, pending_buckets.get(name))
            unresolved = {}
            for rank in pending_ranks[name]:
                bucket = buckets[
                    bisect_right(buckets, rank, key=lambda b: b.first_rank) - 1
                ]
                if (
                    bucket.low == bucket.high
                    or bucket.n_rows <= rank_tolerance * stats.n_known
                ):
                    stats.at_rank[rank] = bucket.high
                else:
                    unresolved[rank] = bucket
            if unresolved:
                pending_ranks[name] = list(unresolved)
                pending_buckets[name] = sorted(
                    set(unresolved.values()), key=lambda b: b.low
                )
                pending_exprs[name] = _restrict_to_buckets(
                    values[name], pending_buckets[name], bits
                )
    return stats_by_column


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's linearly interpolated quantiles; each is None if the column has no values."""

    def get_adjacent_ranks(n_non_null: int) -> list[int]:
        return [
            round_fn(p * (n_non_null - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, probability: float) -> float | None:
        if not stats.n_known:
            return None
        rank = probability * (stats.n_known - 1)
        low = stats.at_rank[math.floor(rank)]
        high = stats.at_rank[math.ceil(rank)]
        return low if low == high else low * (1 - rank % 1) + high * (rank % 1)

    stats_by_column = compute_order_statistics(
        df, {name: F.col(name).cast("double") for name in columns}, get_adjacent_ranks
    )
    return {
        name: [interpolate(stats_by_column[name], p) for p in probabilities]
        for name in columns
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's median (the mean of the middle two for an even count), or None if it has no values."""
    return {
        name: quantiles[0]
        for name, quantiles in exact_quantiles(df, columns, [0.5]).items()
    }


def approximate_quantile(
    value: Column, probabilities: float | Sequence[float], rank_error: float
) -> Column:
    """Return a single-scan quantile aggregate with a relative rank error of at most ``rank_error``."""
    # Merging sketches from many tasks can exceed their nominal error, so request a fifth of the allowed error.
    return F.percentile_approx(value, probabilities, math.ceil(5 / rank_error))


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.005
) -> dict[str, float | None]:
    """Return each column's approximate median, an observed value with a relative rank error within ``rank_error``."""
    medians = (
        approximate_quantile(F.col(name), 0.5, rank_error).alias(name)
        for name in columns
    )
    return df.agg(*medians).first().asDict()


def _bucket_number(value: Column, bits: int | None) -> Column:
    """Return the logarithmic bucket ID. Finer buckets nest in coarser ones; zero gets its own null bucket."""
    if bits is None:
        return value
    return F.floor(F.log2(F.abs(value.cast("double"))) * float(1 << bits)) * 2 + (
        value < 0
    ).cast("int")


def _restrict_to_buckets(
    value: Column, buckets: Sequence[_Bucket], bits: int | None
) -> Column:
    in_range = value.between(buckets[0].low, buckets[-1].high)
    return F.when(
        in_range
        & _bucket_number(value, bits).isin([bucket.number for bucket in buckets]),
        value,
    )


def _unpivot_with_counts(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Unpivot to rows of ``series`` (the column index), ``value`` and ``n_rows`` (a partial occurrence count)."""
    long_df = df.select(
        F.posexplode(F.array(*values)).alias("series", "value"), F.expr("1L AS n_rows")
    )
    if len(values) <= _MAX_EXPLODED_COLUMNS:
        return long_df

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_counts = [column.value_counts() for column in batch.columns]
            series = [
                pa.repeat(pa.scalar(i, pa.int32()), len(counts))
                for i, counts in enumerate(value_counts)
            ]
            columns = [
                pa.concat_arrays(series),
                *pa.concat_arrays(value_counts).flatten(),
            ]
            yield pa.record_batch(columns, names=["series", "value", "n_rows"])

    value_type = long_df.schema["value"].dataType
    wide_df = df.select(
        *(value.cast(value_type).alias(f"_{i}") for i, value in enumerate(values))
    )
    return wide_df.mapInArrow(count_values, long_df.schema)


def _count_buckets(
    df: DataFrame, values: Mapping[str, Column], bits: int | None
) -> dict[str, list[Row]]:
    long_df = _unpivot_with_counts(df, list(values.values())).dropna()
    counts_df = long_df.groupBy(
        "series", _bucket_number(F.col("value"), bits).alias("number")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n_rows").alias("n_rows"),
    )
    names = list(values)
    histograms = defaultdict(list)
    for row in sorted(counts_df.collect(), key=lambda row: row.low):
        histograms[names[row.series]].append(row)
    return histograms


def _rank_buckets(
    histogram: Sequence[Row], parents: Sequence[_Bucket] | None
) -> list[_Bucket]:
    """Assign each bucket the rank of its lowest value. A parent's first child inherits the parent's rank."""
    parent_ranks = {parent.low: parent.first_rank for parent in parents or ()}
    buckets, rank = [], 0
    for row in histogram:
        rank = parent_ranks.get(row.low, rank)
        buckets.append(_Bucket(row.number, row.low, row.high, row.n_rows, rank))
        rank += row.n_rows
    return buckets
