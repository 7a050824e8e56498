"""Exact row positions and running totals over groups that are too large for one task.

A plain window processes each group in a single task. This module range-partitions the rows into slices at
sampled keys, sorts each slice independently, and carries forward the totals of the preceding slices. The
boundaries are embedded in the plan as literals, so slice assignment is deterministic across task retries.
The sample affects only how balanced the slices are, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from foldwise.checks import require_no_column_conflicts
from foldwise.functions.cells import array_literal
from foldwise.session import MAX_SLICES, WINDOW_ROWS

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
SLICES_PER_TASK = 16
SAMPLED_KEYS_PER_SLICE = 16
# Approximate number of rows that a task can sort in memory.
SORTED_ROWS_PER_TASK = 1_000_000

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"
_RANK_COLUMN = "_rank"

Order = Sequence[str | Column]


def with_position(
    df: DataFrame, order_by: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the zero-based row number within the group, and ``group_rows``, the group size.

    ``order_by`` is ascending and must be unique within a group. Without ``group_cols`` the table is one group.
    ``df`` is read several times, so it should be a scan or a materialized table.
    """
    require_no_column_conflicts(df, ["position", "group_rows"])
    if group_cols:
        counted_df = with_running_totals(
            df, order_by, group_cols, {"_rows": F.lit(1).cast("bigint")}
        )
        columns = {
            "position": F.coalesce("_rows_before", F.lit(0)),
            "group_rows": F.col("_rows_total"),
        }
        return counted_df.withColumns(columns).drop("_rows_before", "_rows_total")

    sliced_df = _with_slices(df, order_by, df.count())
    return _assign_positions(sliced_df, _count_rows_per_slice(sliced_df), order_by)


def with_random_position(
    df: DataFrame,
    order_by: Order,
    hash_fraction: Column,
    label: str | None = None,
    *,
    per_class: bool = False,
) -> DataFrame:
    """Like ``with_position``, for a hash ordering, which gives balanced slices without counting or sampling.

    ``hash_fraction`` is uniform in [0, 1) and non-decreasing along ``order_by``. With a ``label``, rows are ordered
    by class first, or numbered within each class if ``per_class`` is set. Only a boolean label's classes are known
    in advance, so other label types fall back to sampled boundaries.
    """
    if label and not isinstance(df.schema[label].dataType, BooleanType):
        return (
            with_position(df, order_by, [label])
            if per_class
            else with_position(df, [label, *order_by])
        )
    require_no_column_conflicts(df, ["position", "group_rows"])
    n_slices = _get_max_slices(df.sparkSession)
    class_index = (
        F.coalesce(F.col(label).cast("int") + 1, F.lit(0)) if label else F.lit(0)
    )
    slice_id = class_index * n_slices + F.floor(hash_fraction * n_slices).cast("int")
    sliced_df = df.withColumn(_SLICE_COLUMN, slice_id)
    sizes = _count_rows_per_slice(sliced_df)
    slices_per_group = n_slices if per_class else None
    if sum(sizes) <= WINDOW_ROWS.of(df.sparkSession):
        return _assign_positions(sliced_df, sizes, order_by, slices_per_group)
    rank = class_index.cast("bigint") * (1 << 40) + F.floor(hash_fraction * (1 << 40))
    return _assign_positions_by_rank(
        df.withColumns({_SLICE_COLUMN: slice_id, _RANK_COLUMN: rank}),
        sizes,
        order_by,
        slices_per_group,
    )


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    combine: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Add ``<measure>_before``, aggregated over the group's preceding rows, and ``<measure>_total``, over all its rows.

    ``combine`` is ``sum``, ``min`` or ``max``. ``<measure>_before`` is null for the first row of a group. The other
    arguments are as for ``with_position``. Groups are counted first, and a plain window is used if all are small.
    """
    n_rows, max_group_size = (
        df.groupBy(*group_cols).count().agg(F.sum("count"), F.max("count")).first()
    )
    if n_rows and max_group_size > WINDOW_ROWS.of(df.sparkSession):
        sliced_df = _with_slices(
            df, [F.xxhash64(*group_cols), *order_by] if group_cols else order_by, n_rows
        )
        return _carry_across_slices(sliced_df, order_by, group_cols, measures, combine)

    group_window = Window.partitionBy(*group_cols)
    preceding_rows = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before_exprs = {
        f"{name}_before": combine(measure).over(preceding_rows)
        for name, measure in measures.items()
    }
    total_exprs = {
        f"{name}_total": combine(measure).over(group_window)
        for name, measure in measures.items()
    }
    return df.withColumns(before_exprs | total_exprs)


def _count_rows_per_slice(sliced_df: DataFrame) -> list[int]:
    counts = dict(sliced_df.groupBy(_SLICE_COLUMN).count().collect())
    return [counts.get(slice_id, 0) for slice_id in range(max(counts, default=0) + 1)]


def _get_slice_offsets_and_group_sizes(
    sizes: Sequence[int], slices_per_group: int | None
) -> tuple[list[int], list[int]]:
    """Return each slice's starting offset within its group, and the size of that group."""
    offsets, group_sizes = [], []
    for group in batched(sizes, slices_per_group or len(sizes)):
        offsets += accumulate(group[:-1], initial=0)
        group_sizes += [sum(group)] * len(group)
    return offsets, group_sizes


def _lookup_by_slice(values: Sequence[int]) -> Column:
    return array_literal(values, "bigint")[F.col(_SLICE_COLUMN)]


def _assign_positions(
    sliced_df: DataFrame,
    sizes: Sequence[int],
    order_by: Order,
    slices_per_group: int | None = None,
) -> DataFrame:
    """Number each slice's rows, starting at its offset within the group. By default all slices form one group."""
    offset, group_size = map(
        _lookup_by_slice, _get_slice_offsets_and_group_sizes(sizes, slices_per_group)
    )
    index_in_slice = (
        F.row_number().over(Window.partitionBy(_SLICE_COLUMN).orderBy(*order_by)) - 1
    )
    return sliced_df.withColumns(
        {"position": offset + index_in_slice, "group_rows": group_size}
    ).drop(_SLICE_COLUMN)


def _assign_positions_by_rank(
    ranked_df: DataFrame,
    sizes: Sequence[int],
    order_by: Order,
    slices_per_group: int | None,
) -> DataFrame:
    """Like ``_assign_positions``, given a nearly unique rank that is non-decreasing along the slices and ``order_by``.

    A window sorts by slice ID first, on which nearly all rows tie, so it falls back to comparing whole rows. Here each
    task sorts a range of consecutive slices by rank and uses ``order_by`` only to break ties.
    """
    spark, n_rows = ranked_df.sparkSession, sum(sizes)
    min_tasks = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / max(WINDOW_ROWS.of(spark), 1)),
    )
    n_tasks = max(min_tasks, min(math.ceil(n_rows / SORTED_ROWS_PER_TASK), len(sizes)))
    global_starts = list(accumulate(sizes[:-1], initial=0))
    task_starts = {}
    tasks = [start * n_tasks // n_rows for start in global_starts]
    slice_offsets, group_sizes = _get_slice_offsets_and_group_sizes(
        sizes, slices_per_group
    )
    offsets = [
        offset - start + task_starts.setdefault(task, start)
        for offset, start, task in zip(slice_offsets, global_starts, tasks)
    ]

    sorted_df = ranked_df.repartitionById(
        n_tasks, _lookup_by_slice(tasks).cast("int")
    ).sortWithinPartitions(_RANK_COLUMN, *order_by)
    position = _lookup_by_slice(offsets) + F.monotonically_increasing_id() % (1 << 33)
    return sorted_df.withColumns(
        {"position": position, "group_rows": _lookup_by_slice(group_sizes)}
    ).drop(_SLICE_COLUMN, _RANK_COLUMN)


def _carry_across_slices(
    sliced_df: DataFrame,
    order_by: Order,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    combine: Callable[[Column], Column],
) -> DataFrame:
    """Compute running totals without a join by prepending to each slice a row that aggregates the preceding slices."""
    before_cols = [f"{name}_before" for name in measures]
    total_cols = [f"{name}_total" for name in measures]
    rows_df = sliced_df.withColumns(
        {**dict(zip(before_cols, measures.values())), _CARRY_COLUMN: F.lit(False)}
    )

    # These two windows process one row per slice, so at most MAX_SLICES rows.
    group_window = Window.partitionBy(*group_cols)
    preceding_slices = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals_df = rows_df.groupBy(*group_cols, _SLICE_COLUMN).agg(
        *(combine(F.col(name)).alias(name) for name in before_cols)
    )
    carry_df = slice_totals_df.select(
        *group_cols,
        _SLICE_COLUMN,
        F.lit(True).alias(_CARRY_COLUMN),
        *(
            combine(F.col(name)).over(group_window).alias(total_col)
            for name, total_col in zip(before_cols, total_cols)
        ),
        *(
            combine(F.col(name)).over(preceding_slices).alias(name)
            for name in before_cols
        ),
    )

    slice_window = Window.partitionBy(*group_cols, _SLICE_COLUMN).orderBy(
        F.desc(_CARRY_COLUMN), *order_by
    )
    preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    running_exprs = {
        name: combine(F.col(name)).over(preceding_rows)
        for name in before_cols + total_cols
    }
    combined_df = rows_df.unionByName(carry_df, allowMissingColumns=True).withColumns(
        running_exprs
    )
    return combined_df.filter(~F.col(_CARRY_COLUMN)).drop(_SLICE_COLUMN, _CARRY_COLUMN)


def _with_slices(df: DataFrame, order_by: Order, n_rows: int) -> DataFrame:
    """Add a slice ID that is non-decreasing along ``order_by``, using binary search over the slice boundaries."""
    sort_cols = (
        F.col(column) if isinstance(column, str) else column for column in order_by
    )
    keyed_df = df.withColumn(
        "_key",
        F.struct(*(column.alias(f"part_{i}") for i, column in enumerate(sort_cols))),
    )
    # Cast the key to the boundaries' type once to avoid a cast in every comparison.
    keyed_df = keyed_df.withColumn(
        "_key", F.col("_key").cast(keyed_df.schema["_key"].dataType.toNullable())
    )
    boundaries, n_boundaries = _sample_slice_boundaries(keyed_df, n_rows)

    sliced_df = keyed_df.withColumn(_SLICE_COLUMN, F.lit(0))
    for bit in reversed(range(n_boundaries.bit_length())):
        candidate_slice = F.col(_SLICE_COLUMN) + (1 << bit)
        reaches_boundary = F.col("_key") >= F.get(boundaries, candidate_slice - 1)
        sliced_df = sliced_df.withColumn(
            _SLICE_COLUMN,
            F.when(reaches_boundary, candidate_slice).otherwise(F.col(_SLICE_COLUMN)),
        )
    return sliced_df.drop("_key")


def _sample_slice_boundaries(keyed_df: DataFrame, n_rows: int) -> tuple[Column, int]:
    """Select evenly spaced boundary keys from a sample whose size depends only on the number of slices."""
    spark = keyed_df.sparkSession
    target_slices = 1 + SLICES_PER_TASK * n_rows // WINDOW_ROWS.of(spark)
    n_slices = min(target_slices, _get_max_slices(spark))

    sample_df = keyed_df.sample(
        min(1.0, n_slices * SAMPLED_KEYS_PER_SLICE / max(n_rows, 1)), seed=0
    )
    step = max(1, min(SAMPLED_KEYS_PER_SLICE, n_rows // n_slices))
    boundaries = F.filter(
        F.sort_array(F.collect_list("_key")), lambda _, index: (index + 1) % step == 0
    )
    boundaries_df = sample_df.agg(boundaries.alias("cuts"))
    boundaries_json, n_boundaries = boundaries_df.select(
        F.to_json("cuts"), F.size("cuts")
    ).first()
    return (
        F.from_json(F.lit(boundaries_json), boundaries_df.schema["cuts"].dataType),
        n_boundaries,
    )


def _get_max_slices(spark: SparkSession) -> int:
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(SLICES_PER_TASK * n_tasks, MAX_SLICES.of(spark))
