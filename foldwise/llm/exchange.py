"""Exchange clustering (Kneser and Ney, 1993), with the vocabulary sharded across tasks (Uszkoreit and Brants, 2008).

Each unit is reassigned to the class that maximizes the class bigram likelihood. A task updates its own units
sequentially, holding other tasks' units fixed at their assignments from the previous round.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.arrays import find_run_offsets, count_unique
from foldwise.llm.counts import (
    PACKED_COUNTS_SCHEMA,
    Buckets,
    CompressedBuckets,
    CountTable,
    iter_buckets,
    map_blocks_with_counts,
)
from foldwise.llm.documents import DocumentBlocks
from foldwise.session import BROADCAST_BYTES
from foldwise.sources.workspace import materialize

# Id of the unit that marks the start and end of every text, and of the class reserved for it.
BOUNDARY = 0

_MIN_SHARDS = 4
_CELLS_PER_SHARD = 2_000_000


@dataclass(frozen=True)
class Clustering:
    """Class assignments of all observed units, materialized in ``table`` with class ids in place of counts."""

    table: CountTable
    n_units: int
    n_classes: int

    def map_buckets(
        self,
        count_table: CountTable,
        extract_units: Callable,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with the keys and counts of each bucket of ``count_table``, and the classes indexed by unit.

        Only the classes of ``extract_units(keys, counts)`` may be read, as a large clustering looks up just those.
        """
        n_units = self.n_units
        dtype = np.min_scalar_type(self.n_classes)
        buckets = count_table.buckets

        def build_class_lookup(units: np.ndarray, classes: np.ndarray) -> np.ndarray:
            lookup = np.zeros(n_units, dtype)
            lookup[units] = classes
            return lookup

        if can_broadcast(count_table.runs.sparkSession, n_units):
            full_lookup = build_class_lookup(*self._collected)
            return count_table.map_buckets(
                lambda keys, counts: func(keys, counts, full_lookup), schema
            )

        def extract_block_units(block: pa.Table) -> np.ndarray:
            return extract_units(*buckets.unpack(block))

        def map_block(block: pa.Table, classes: np.ndarray) -> pa.Table:
            return pa.table(
                func(
                    *buckets.unpack(block),
                    build_class_lookup(
                        count_unique(extract_block_units(block))[0], classes
                    ),
                )
            )

        blocks = DocumentBlocks(
            count_table.runs.withColumn("block", F.col("bucket")),
            count_table.runs.count(),
        )
        return map_blocks_with_counts(
            blocks, self.table.answer(blocks, extract_block_units), map_block, schema
        )

    @cached_property
    def _collected(self) -> list[np.ndarray]:
        def downcast(units: np.ndarray, classes: np.ndarray) -> dict:
            return {"unit": units.astype(np.int32), "class": classes.astype(np.int32)}

        return [
            column.to_numpy()
            for column in self.table.map_buckets(
                downcast, "unit int, class int"
            ).toArrow()
        ]


def can_broadcast(spark: SparkSession, n_units: int) -> bool:
    """Return whether two 64-bit values per unit fit within the broadcast limit. Does not affect the model."""
    return 16 * n_units <= BROADCAST_BYTES.of(spark)


def pack_bucket(buckets: Buckets, keys: np.ndarray, values: np.ndarray) -> dict:
    """Pack one bucket's sorted keys and values into the column dict that ``map_buckets`` expects."""
    (batch,) = buckets.pack(keys, values.astype(np.int64)).to_batches()
    return dict(zip(batch.column_names, batch.columns))


def cluster_units(
    bigrams: CountTable, n_units: int, n_tokens: int, n_classes: int, n_rounds: int
) -> tuple[Clustering, np.ndarray]:
    """Return class assignments and class bigram counts, given bigram counts keyed by ``first * n_units + second``.

    Only half of the units may move in a round, which keeps tasks from undoing each other's gains. The clustering
    with the highest likelihood across all rounds is returned, so the result is never worse than the initialization.
    """
    bigram_index = _index_bigrams_by_unit(bigrams, n_units, n_tokens)
    clustering = _init_classes_by_frequency(bigram_index, n_units, n_classes)
    class_bigrams = _count_class_bigrams(bigram_index, clustering)
    best_clustering = clustering
    best_class_bigrams = class_bigrams
    for round_no in range(n_rounds):
        clustering = _run_exchange_round(
            bigram_index, clustering, class_bigrams, round_no % 2
        )
        class_bigrams = _count_class_bigrams(bigram_index, clustering)
        if log_likelihood(class_bigrams) > log_likelihood(best_class_bigrams):
            best_clustering = clustering
            best_class_bigrams = class_bigrams
    return best_clustering, best_class_bigrams


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the part of the training log-likelihood that depends on the class assignments."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _index_bigrams_by_unit(
    bigrams: CountTable, n_units: int, n_tokens: int
) -> CountTable:
    """Index each bigram by both its units as ``(unit, is second, other unit)``, keeping a unit's keys in one bucket."""
    buckets = bigrams.buckets

    def emit_both_directions(batches):
        for keys, counts in iter_buckets(batches, buckets):
            first, second = np.divmod(keys, n_units)
            yield 2 * first * n_units + second, counts
            yield (2 * second + 1) * n_units + first, counts

    n_shards = max(_MIN_SHARDS, ceil(2 * min(n_units**2, n_tokens) / _CELLS_PER_SHARD))
    return CountTable.build(
        bigrams.runs,
        emit_both_directions,
        CompressedBuckets(2 * n_units * ceil(n_units / n_shards)),
    )


def _init_classes_by_frequency(
    bigram_index: CountTable, n_units: int, n_classes: int
) -> Clustering:
    """Assign each shard's units to classes round-robin by descending frequency. Shards start at different classes."""
    shards = Buckets(bigram_index.buckets.span // (2 * n_units))

    def assign_classes(keys: np.ndarray, counts: np.ndarray) -> dict:
        key_units = keys // (2 * n_units)
        run_starts = find_run_offsets(key_units)[:-1]
        ranks = np.argsort(
            np.argsort(-np.add.reduceat(counts, run_starts), kind="stable")
        )
        classes = 1 + (ranks + key_units[0] * (n_classes - 1) // n_units) % (
            n_classes - 1
        )
        return pack_bucket(
            shards,
            key_units[run_starts],
            np.where(key_units[run_starts] == BOUNDARY, BOUNDARY, classes),
        )

    return Clustering(
        CountTable(
            materialize(bigram_index.map_buckets(assign_classes, PACKED_COUNTS_SCHEMA)),
            shards,
        ),
        n_units,
        n_classes,
    )


def _map_shards(
    bigram_index: CountTable, clustering: Clustering, func: Callable, schema: str
) -> DataFrame:
    n_units = clustering.n_units
    return clustering.map_buckets(
        bigram_index,
        lambda keys, counts: np.concatenate([keys // (2 * n_units), keys % n_units]),
        func,
        schema,
    )


def _count_class_bigrams(
    bigram_index: CountTable, clustering: Clustering
) -> np.ndarray:
    """Return the matrix of class bigram counts."""
    n_units = clustering.n_units
    n_classes = clustering.n_classes

    def count_shard(keys: np.ndarray, counts: np.ndarray, classes: np.ndarray) -> dict:
        unit_and_direction, context_units = np.divmod(keys, n_units)
        totals = np.bincount(
            classes[unit_and_direction >> 1] * np.int64(n_classes)
            + classes[context_units],
            counts * (1 - (unit_and_direction & 1)),
        )
        cells = np.flatnonzero(totals)
        return {"cell": cells, "total": totals[cells].astype(np.int64)}

    partial_counts = _map_shards(
        bigram_index, clustering, count_shard, "cell bigint, total bigint"
    )
    cells, totals = partial_counts.groupBy("cell").sum("total").toArrow()
    return (
        np.bincount(cells.to_numpy(), totals.to_numpy(), n_classes**2)
        .reshape(n_classes, -1)
        .astype(float)
    )


def _run_exchange_round(
    bigram_index: CountTable,
    clustering: Clustering,
    class_bigrams: np.ndarray,
    parity: int,
) -> Clustering:
    n_units = clustering.n_units
    n_classes = clustering.n_classes
    shards = clustering.table.buckets

    def reassign_units(
        keys: np.ndarray, counts: np.ndarray, classes: np.ndarray
    ) -> dict:
        local_classes = classes.copy()
        local_class_bigrams = class_bigrams.copy()
        key_units, context_units = np.divmod(keys, n_units)
        direction_offsets = (key_units & 1) * n_classes
        key_units >>= 1
        bounds = find_run_offsets(key_units)
        units = key_units[bounds[:-1]]
        non_self_counts = np.where(key_units == context_units, 0.0, counts)
        self_counts = (
            np.add.reduceat(counts, bounds[:-1])
            - np.add.reduceat(non_self_counts, bounds[:-1])
        ) / 2
        for unit, self_count, (start, end) in zip(
            units.tolist(), self_counts.tolist(), pairwise(bounds.tolist())
        ):
            if unit != BOUNDARY and unit % 2 == parity:
                bins = direction_offsets[start:end] + local_classes.take(
                    context_units[start:end]
                )
                context_counts = np.bincount(
                    bins, non_self_counts[start:end], 2 * n_classes
                )
                next_counts = context_counts[:n_classes]
                prev_counts = context_counts[n_classes:]
                local_classes[unit] = _move_unit(
                    local_class_bigrams,
                    int(local_classes[unit]),
                    next_counts,
                    prev_counts,
                    self_count,
                )
        return pack_bucket(shards, units, local_classes[units])

    return replace(
        clustering,
        table=CountTable(
            materialize(
                _map_shards(
                    bigram_index, clustering, reassign_units, PACKED_COUNTS_SCHEMA
                )
            ),
            shards,
        ),
    )


def _move_unit(
    class_bigrams: np.ndarray,
    current_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> int:
    """Return a unit's best class and update ``class_bigrams``, given its adjacent-class and self-transition counts."""

    def update_counts(target_class: int, sign: int) -> None:
        class_bigrams[target_class] += sign * next_counts
        class_bigrams[:, target_class] += sign * prev_counts
        class_bigrams[target_class, target_class] += sign * self_count

    def compute_gain(matrix: np.ndarray, increments: np.ndarray) -> np.ndarray:
        nonzero_indices = increments.nonzero()[0]
        cells = matrix[nonzero_indices]
        return (
            _x_log_x(cells + increments[nonzero_indices, None]) - _x_log_x(cells)
        ).sum(axis=0)

    update_counts(current_class, -1)
    class_totals = class_bigrams.sum(axis=1)
    diagonal = class_bigrams.diagonal()
    gains = compute_gain(class_bigrams.T, next_counts) + compute_gain(
        class_bigrams, prev_counts
    )
    # Correct the diagonal cell, which receives the row and column increments together rather than separately.
    gains += _x_log_x(diagonal + next_counts + prev_counts + self_count) + _x_log_x(
        diagonal
    )
    gains -= _x_log_x(diagonal + next_counts) + _x_log_x(diagonal + prev_counts)
    gains -= 2 * (
        _x_log_x(class_totals + next_counts.sum() + self_count) - _x_log_x(class_totals)
    )
    gains[BOUNDARY] = -np.inf
    best_class = int(gains.argmax())
    update_counts(best_class, 1)
    return best_class
