"""Exact corpus-wide counts of integer keys, such as word or shingle hashes, without a row for each key.

Counts are pre-aggregated map-side, so even the hottest key is shuffled only once per task. They are then
shuffled as packed runs, one per key-range bucket. A document block looks up the counts of its keys by sending
requests to their buckets, which respond in the same key order. Nothing is broadcast.

With very many blocks, a run would hold a single key and a hot key's bucket would get a request from every block.
Intermediate relays then merge the requests, limiting each group's fan-in to the square root of the block count.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from foldwise.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    find_run_offsets,
    count_unique,
    to_binary,
)
from foldwise.llm.documents import DocumentBlocks
from foldwise.session import ConfigLimit
from foldwise.sources.workspace import materialize

KeyCounts = tuple[np.ndarray, np.ndarray]
KeyExtractor = Callable[[pa.Table], np.ndarray]

# Maximum number of blocks that query the buckets directly, without relays. Does not affect the counts.
MAX_DIRECT_BLOCKS = ConfigLimit("spark.foldwise.llm.directBlocks", 16_384)

# A task flushes its partial counts once it has buffered this many keys.
_MAX_BUFFERED_KEYS = 2_000_000
PACKED_COUNTS_SCHEMA = "bucket bigint, keys binary, counts binary"
_REQUEST_SCHEMA = f"{PACKED_COUNTS_SCHEMA}, block bigint"
_RESPONSE_SCHEMA = "block bigint, bucket bigint, counts binary"
# Header of a compressed run: element count and bytes per element.
_HEADER_FORMAT = "<qB"


@dataclass(frozen=True)
class Buckets:
    """Range-partitions non-negative keys into buckets of ``span`` consecutive values."""

    span: int

    @property
    def _offset_type(self) -> type:
        return np.uint32 if self.span <= 1 << 32 else np.int64

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack sorted keys and their counts into one row per bucket."""
        buckets, offsets = np.divmod(keys, self.span)
        bounds = find_run_offsets(buckets)
        packed = {
            "keys": to_binary(offsets.astype(self._offset_type), bounds),
            "counts": to_binary(counts, bounds),
        }
        return pa.table({"bucket": buckets[bounds[:-1]], **packed})

    def unpack(self, runs: pa.Table | pa.RecordBatch) -> KeyCounts:
        offsets, bounds = from_binary(runs["keys"], self._offset_type)
        keys = (
            np.repeat(runs["bucket"].to_numpy() * self.span, np.diff(bounds)) + offsets
        )
        return keys, from_binary(runs["counts"], np.int64)[0]


@dataclass(frozen=True)
class CompressedBuckets(Buckets):
    """Compresses dense keys with mostly small counts, such as bigrams. Does not support ``CountTable.answer``."""

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        bounds = find_run_offsets(keys // self.span)
        buckets = keys[bounds[:-1]] // self.span
        runs = [slice(*endpoints) for endpoints in pairwise(bounds)]
        deltas = (
            np.diff(keys[run], prepend=bucket * self.span)
            for bucket, run in zip(buckets, runs)
        )
        return pa.table(
            {
                "bucket": buckets,
                "keys": _compress(deltas),
                "counts": _compress(counts[run] for run in runs),
            }
        )

    def unpack(self, runs: pa.Table | pa.RecordBatch) -> KeyCounts:
        keys, bounds = _decompress(runs["keys"])
        for bucket, (start, end) in zip(runs["bucket"].to_pylist(), pairwise(bounds)):
            keys[start] += bucket * self.span
            np.cumsum(keys[start:end], out=keys[start:end])
        return keys, _decompress(runs["counts"])[0]


@dataclass(frozen=True)
class CountTable:
    """A materialized table of counts, with one packed row per bucket."""

    runs: DataFrame
    buckets: Buckets

    @classmethod
    def build(
        cls,
        df: DataFrame,
        count_keys: Callable[[Iterator[pa.RecordBatch]], Iterable[KeyCounts]],
        buckets: Buckets,
    ) -> CountTable:
        """Aggregate the key counts that ``count_keys`` yields for each partition of ``df``."""

        def pre_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, n_keys = [], 0
            for key_counts in count_keys(batches):
                buffer.append(key_counts)
                n_keys += len(key_counts[0])
                if n_keys >= _MAX_BUFFERED_KEYS:
                    yield from buckets.pack(*_merge_counts(buffer)).to_batches()
                    buffer, n_keys = [], 0
            if n_keys:
                yield from buckets.pack(*_merge_counts(buffer)).to_batches()

        def merge_runs(runs: pa.Table) -> pa.Table:
            return buckets.pack(*_merge_counts([buckets.unpack(runs)]))

        return cls(
            materialize(
                df.mapInArrow(pre_aggregate, PACKED_COUNTS_SCHEMA)
                .groupBy("bucket")
                .applyInArrow(merge_runs, PACKED_COUNTS_SCHEMA)
            ),
            buckets,
        )

    def map_buckets(
        self, func: Callable[[np.ndarray, np.ndarray], dict], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each bucket's sorted keys and counts, and return the resulting columns."""
        buckets = self.buckets

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key_counts in iter_buckets(batches, buckets):
                yield pa.record_batch(func(*key_counts))

        return self.runs.mapInArrow(map_partition, schema)

    def answer(self, blocks: DocumentBlocks, extract_keys: KeyExtractor) -> DataFrame:
        """Look up the counts of each block's keys, using 0 for missing keys. See ``map_blocks_with_counts``."""
        buckets = self.buckets
        by_bucket = self.runs.groupBy("bucket")

        def lookup_counts(requests: pa.Table, stored_runs: pa.Table) -> pa.Table:
            return _build_responses(
                requests, buckets.unpack(requests)[0], *buckets.unpack(stored_runs)
            )

        return _route_requests(
            blocks,
            extract_keys,
            buckets,
            lambda requests: requests.cogroup(by_bucket).applyInArrow(
                lookup_counts, _RESPONSE_SCHEMA
            ),
        )


def iter_buckets(
    batches: Iterable[pa.RecordBatch], buckets: Buckets
) -> Iterator[KeyCounts]:
    """Unpack the rows of a count table one at a time."""
    for batch in batches:
        for row in range(len(batch)):
            yield buckets.unpack(batch.slice(row, 1))


def count_across_blocks(
    blocks: DocumentBlocks, extract_keys: KeyExtractor, buckets: Buckets
) -> DataFrame:
    """Return the counts of each block's keys, summed across all blocks. See ``map_blocks_with_counts``."""

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        key_counts = buckets.unpack(requests)
        return _build_responses(requests, key_counts[0], *_merge_counts([key_counts]))

    return _route_requests(
        blocks,
        extract_keys,
        buckets,
        lambda requests: requests.applyInArrow(aggregate_counts, _RESPONSE_SCHEMA),
    )


def map_blocks_with_counts(
    blocks: DocumentBlocks,
    responses: DataFrame,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each block and the counts of its distinct keys, in key order."""

    def map_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(block, _unpack_response_counts(block_responses))

    return (
        blocks.rows.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def _compress(runs: Iterable[np.ndarray]) -> pa.Array:
    packed = []
    for run in runs:
        downcast = run.astype(np.min_scalar_type(run.max()))
        packed.append(
            struct.pack(_HEADER_FORMAT, len(run), downcast.itemsize)
            + pa.compress(downcast, "zstd", asbytes=True)
        )
    return pa.array(packed, pa.binary())


def _decompress(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    runs = []
    for packed in column.to_pylist():
        length, itemsize = struct.unpack_from(_HEADER_FORMAT, packed)
        decompressed = pa.decompress(
            packed[struct.calcsize(_HEADER_FORMAT) :],
            length * itemsize,
            "zstd",
            asbytes=True,
        )
        runs.append(np.frombuffer(decompressed, f"u{itemsize}"))
    return np.concatenate(
        [np.empty(0, np.int64), *runs], dtype=np.int64
    ), lengths_to_offsets([len(run) for run in runs])


def _merge_counts(partial_counts: list[KeyCounts]) -> KeyCounts:
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = find_run_offsets(keys)[:-1]
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)


def _route_requests(
    blocks: DocumentBlocks,
    extract_keys: KeyExtractor,
    buckets: Buckets,
    handler: Callable[[GroupedData], DataFrame],
) -> DataFrame:
    """Route the blocks' requests to ``handler``, grouped by bucket, and its responses back to the blocks.

    Blocks are split into groups. A relay serves one group for as many buckets as there are groups, so it holds
    about as many keys as a bucket does. Buckets treat a relay like any other block.
    """
    if blocks.count <= MAX_DIRECT_BLOCKS.of(blocks.rows.sparkSession):
        return handler(
            _build_block_requests(blocks, extract_keys, buckets).groupBy("bucket")
        )
    n_groups = ceil(sqrt(blocks.count))
    relay_buckets = Buckets(min(n_groups * buckets.span, np.iinfo(np.int64).max))

    def merge_requests(requests: pa.Table) -> pa.Table:
        return _pack_requests(
            requests["relay"][0],
            _merge_counts([relay_buckets.unpack(requests)]),
            buckets,
        )

    def fan_out_responses(requests: pa.Table, relay_responses: pa.Table) -> pa.Table:
        keys = relay_buckets.unpack(requests)[0]
        return _build_responses(
            requests,
            keys,
            count_unique(keys)[0],
            _unpack_response_counts(relay_responses),
        )

    relay_id = F.col("bucket") * n_groups + F.col("block") % n_groups
    by_relay = materialize(
        _build_block_requests(blocks, extract_keys, relay_buckets).withColumn(
            "relay", relay_id
        )
    ).groupBy("relay")
    responses = handler(
        by_relay.applyInArrow(merge_requests, _REQUEST_SCHEMA).groupBy("bucket")
    )
    return by_relay.cogroup(responses.groupBy("block")).applyInArrow(
        fan_out_responses, _RESPONSE_SCHEMA
    )


def _build_block_requests(
    blocks: DocumentBlocks, extract_keys: KeyExtractor, buckets: Buckets
) -> DataFrame:
    def build_requests(block: pa.Table) -> pa.Table:
        return _pack_requests(
            block["block"][0], count_unique(extract_keys(block)), buckets
        )

    return blocks.rows.groupBy("block").applyInArrow(build_requests, _REQUEST_SCHEMA)


def _pack_requests(
    requester_id: pa.Scalar, key_counts: KeyCounts, buckets: Buckets
) -> pa.Table:
    runs = buckets.pack(*key_counts)
    return runs.append_column("block", pa.repeat(requester_id, len(runs)))


def _unpack_response_counts(responses: pa.Table) -> np.ndarray:
    return from_binary(responses.sort_by("bucket")["counts"], np.int64)[0]


def _build_responses(
    requests: pa.Table, requested_keys: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    indices = np.searchsorted(keys, requested_keys)
    requested_counts = np.where(
        np.append(keys, -1)[indices] == requested_keys, np.append(counts, 0)[indices], 0
    )
    bounds = from_binary(requests["counts"], np.int64)[1]
    return requests.select(["block", "bucket"]).append_column(
        "counts", to_binary(requested_counts, bounds)
    )
