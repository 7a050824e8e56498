"""Cost-balanced packing of tokenized documents into training sequences.

With attention restricted to each segment, a segment of ``n`` tokens costs ``linear * n + quadratic * n**2``.
Segments are processed longest first, and each is assigned to the lowest-cost sequence with enough remaining
capacity, so that the sequences in a batch take roughly the same compute time.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_integer
from foldwise.llm.arrays import ranges, to_binary
from foldwise.llm.documents import ROW_KEY, DocumentBlocks
from foldwise.llm.tokenizing import TextEncoder

# Larger tasks see most words repeatedly and can reuse their cached tokenization.
_BLOCKS_PER_TASK = 40
_SEGMENTS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Segment compute cost, in tokens. Defaults model a transformer of hidden size 768: ``24 n d^2 + 4 n^2 d``."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def of(self, n_tokens: int | np.ndarray) -> float | np.ndarray:
        return n_tokens * (float(self.linear) + self.quadratic * n_tokens)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_token_id: int = 0,
    cost_model: AttentionCost = AttentionCost(),
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Each block of documents is packed independently into the minimum number of sequences, so its total padding
    is less than one sequence. A null or empty text yields only ``eos_token_id``. Duplicate rows are packed
    once per occurrence, and segments of equal length are ordered by ``doc_id``.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file, which is read on the driver.

    Returns:
        One row per segment with ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
        ``sequence_id`` (unique but not consecutive), ``offset`` in that sequence, ``cost``, and ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    require_integer("capacity", capacity, 1)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    encoder = None

    def pack_block(block: pa.Table) -> pa.Table:
        nonlocal encoder
        encoder = encoder or TextEncoder(tokenizer_broadcast.value)
        block = block.sort_by([(name, "ascending") for name in ROW_KEY])
        ids, doc_offsets = encoder.encode(block["text"])
        ids, doc_offsets = np.insert(ids, doc_offsets[1:], eos_token_id).astype(
            "<u4", copy=False
        ), doc_offsets + np.arange(len(doc_offsets))
        doc_lengths = np.diff(doc_offsets)
        rows, starts, lengths, sequence_ids, offsets = _place_documents(
            doc_lengths, capacity, cost_model
        )
        return pa.table(
            {
                "doc_id": block["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[rows],
                "sequence_id": (block["block"][0].as_py() << 32) + sequence_ids,
                "offset": offsets,
                "cost": cost_model.of(lengths),
                "ids": to_binary(ids, np.append(doc_offsets[rows] + starts, len(ids))),
            }
        )

    return (
        DocumentBlocks.deal(documents, _BLOCKS_PER_TASK)
        .rows.groupBy("block")
        .applyInArrow(pack_block, _SEGMENTS_SCHEMA)
    )


def assemble_sequences(segments_df: DataFrame) -> DataFrame:
    """Return rows of ``sequence_id``, ``n_tokens``, ``cost``, ``doc_ids``, ``lengths`` and unpadded ``ids``."""
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        ).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    output_columns = {
        "doc_ids": F.col("pieces.doc_id"),
        "lengths": F.col("pieces.length"),
        "ids": ids,
    }
    return sequences_df.withColumns(output_columns).drop("pieces")


def pack_balanced(
    sizes: Sequence[int], capacity: int, cost_model: AttentionCost
) -> list[tuple[int, int, int, int, int]]:
    """Pack items into the fewest sequences and return ``(item, start, length, sequence_id, offset)`` per segment.

    An item that fits in no sequence is split: it fills the one with the most free space and the remainder is requeued.
    """
    pending = sorted((-size, item, 0) for item, size in enumerate(sizes) if size)
    # Item sizes never increase, so a sequence stays unavailable until the items are small enough to fit.
    unavailable = [
        (0, 0.0, sequence_id) for sequence_id in range(ceil(sum(sizes) / capacity))
    ]
    available, segments = [], []
    while pending:
        negative_size, item, start = heapq.heappop(pending)
        size = -negative_size
        while unavailable and unavailable[0][0] + size <= capacity:
            used, total_cost, sequence_id = heapq.heappop(unavailable)
            heapq.heappush(available, (total_cost, used, sequence_id))
        if available:
            total_cost, used, sequence_id = heapq.heappop(available)
        else:
            used, total_cost, sequence_id = heapq.heappop(unavailable)
        length = min(size, capacity - used)
        segments.append((item, start, length, sequence_id, used))
        heapq.heappush(
            unavailable,
            (used + length, total_cost + cost_model.of(length), sequence_id),
        )
        if length < size:
            heapq.heappush(pending, (length - size, item, start + length))
    return segments


def _place_documents(
    doc_lengths: np.ndarray, capacity: int, cost_model: AttentionCost
) -> np.ndarray:
    """Return the ``pack_balanced`` columns in document order. Long documents first fill dedicated sequences."""
    n_full, remainders = np.divmod(doc_lengths, capacity)
    rows = np.repeat(np.arange(len(doc_lengths)), n_full)
    full_segments = np.stack(
        np.broadcast_arrays(
            rows, ranges(0, n_full) * capacity, capacity, np.arange(len(rows)), 0
        )
    )
    items, starts, lengths, sequence_ids, offsets = (
        np.array(pack_balanced(remainders.tolist(), capacity, cost_model), int)
        .reshape(-1, 5)
        .T
    )
    segments = np.hstack(
        [
            full_segments,
            [
                items,
                starts + n_full[items] * capacity,
                lengths,
                sequence_ids + len(rows),
                offsets,
            ],
        ]
    )
    return np.ascontiguousarray(segments[:, np.lexsort((segments[1], segments[0]))])
