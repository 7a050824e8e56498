"""Finds benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every sliding window of ``window`` words, the k-gram with the smallest hash is a fingerprint. A window shared
by a document and a benchmark item therefore has the same fingerprint at the same offset in both. Fingerprints are
joined, and each candidate is expanded to its surrounding windows and compared word for word, so the result is exact.

Every join is many-to-one, so boilerplate shared by many items and documents never produces a cross product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_integer
from foldwise.llm.arrays import find_run_offsets, slice_text_batches
from foldwise.llm.documents import (
    ROW_KEY,
    text_hash,
    text_or_empty,
    select_texts,
    join_decisions,
)
from foldwise.llm.words import PUNCTUATION_DELIMITED_WORD, TokenizedTexts, hash_ngrams
from foldwise.operators.lookup import lookup_join
from foldwise.session import run_concurrently
from foldwise.sources.tables import repartition_small_scan
from foldwise.sources.workspace import materialize

# Maximum size, in 64-bit words (16 MB), of the Bloom filter that prunes non-matching fingerprints before the join.
_MAX_FILTER_WORDS = 1 << 21
_FINGERPRINTS_SCHEMA = "n_words bigint, fingerprints array<struct<reach: int, hash: bigint, first: bigint, context: string>>"
_FINGERPRINT_TYPE = pa.struct(
    {"reach": "int32", "hash": "int64", "first": "int64", "context": "string"}
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Find the spans of each document that match ``window`` consecutive words of a benchmark item.

    Words are delimited by ASCII punctuation and whitespace, with A-Z lowercased. A shorter item must match in
    full; a null or wordless item never matches. Rows of ``benchmark`` (``item_id``, ``text``) that share an id
    count as one item. Rows with a null id still produce matches but are omitted from ``item_ids``.

    Returns:
        For each row ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``spans`` (the merged ``[start, end)``
        ranges of matched words), ``item_ids`` (sorted as strings), and ``contaminated``: true if any words
        match and they make up at least ``min_percent`` percent of the document.
    """
    require_integer("window", window, 1)
    item_fingerprints = materialize(_fingerprint_items(benchmark, window))
    fingerprinted_docs, fingerprint_index, (passages, item_sets) = run_concurrently(
        documents.sparkSession,
        lambda: materialize(
            _fingerprint_documents(documents, item_fingerprints, window)
        ),
        lambda: materialize(
            item_fingerprints.groupBy("reach", "hash").agg(
                F.collect_set("length").alias("lengths")
            )
        ),
        lambda: _index_item_passages(item_fingerprints),
    )

    doc_fingerprints = fingerprinted_docs.select("row", F.inline("fingerprints"))
    candidates = lookup_join(
        doc_fingerprints, fingerprint_index, ["reach", "hash"], spread_by="row"
    ).withColumn("length", F.explode("lengths"))
    matches = lookup_join(
        _expand_to_passages(candidates, "row"), passages, ["passage"], spread_by="row"
    ).dropna(subset="owners")
    spans_by_item_set = matches.groupBy("row", "owners").agg(
        F.collect_set("span").alias("spans")
    )
    matched_spans = F.flatten(F.collect_list("spans"))
    matches_by_row = (
        lookup_join(spans_by_item_set, item_sets, ["owners"], spread_by="row")
        .groupBy("row")
        .agg(
            F.sort_array(matched_spans["start"]).alias("starts"),
            F.sort_array(matched_spans["end"]).alias("ends"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
    )

    joined = lookup_join(
        fingerprinted_docs.drop("fingerprints"),
        materialize(matches_by_row),
        ["row"],
        spread_by="row",
    )
    spans = F.coalesce(_merge_spans("starts", "ends"), F.array())
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return joined.select(
        *ROW_KEY,
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all input columns."""
    contaminated = find_contamination(documents, benchmark, window, min_percent).filter(
        "contaminated"
    )
    joined = join_decisions(
        documents, contaminated.select(*ROW_KEY, "contaminated").distinct()
    )
    return joined.filter(F.col("contaminated").isNull()).select("document.*")


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes, the rightmost if tied."""
    n_windows = max(len(hashes) - width + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, width):
        shifted = hashes[offset : offset + n_windows]
        np.maximum(
            min_offsets, (shifted <= min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, shifted, out=min_hashes)
    return np.arange(n_windows) + min_offsets


def _fingerprint_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Winnow each item with a guarantee threshold (``reach``, the match length always detected) based on its length.

    Short items round it down to a power of two, so documents only need to be winnowed at a few thresholds.
    """

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts.split(batch["text"], PUNCTUATION_DELIMITED_WORD)
            lengths = words.per_text
            thresholds = np.where(
                lengths >= window,
                window,
                1 << np.log2(np.maximum(lengths, 1)).astype(int),
            )
            fingerprints = _compute_fingerprints(
                words, np.unique(thresholds).tolist(), window, None
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "own": thresholds,
                    "n_words": lengths,
                    "fingerprints": fingerprints,
                }
            )

    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    fingerprinted_items = items.mapInArrow(
        fingerprint_partition, f"item_id string, own bigint, {_FINGERPRINTS_SCHEMA}"
    )
    length = F.least("n_words", F.lit(window)).cast("int")
    exploded = fingerprinted_items.select(
        "item_id", "own", length.alias("length"), F.inline("fingerprints")
    )
    return exploded.filter(F.col("reach") == F.col("own")).drop("own")


def _index_item_passages(item_fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two lookup tables: ``passage`` to the digest of its item set (``owners``), and digest to ``item_ids``.

    Adjacent windows usually belong to the same items, so a document fetches each id list only once.
    """
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    items_by_passage = (
        _expand_to_passages(item_fingerprints, "item_id")
        .groupBy("passage")
        .agg(item_ids)
    )
    passages = materialize(
        items_by_passage.withColumn("owners", F.unhex(F.sha1(F.to_json("item_ids"))))
    )
    return passages.drop("item_ids"), materialize(passages.drop("passage").distinct())


def _fingerprint_documents(
    documents: DataFrame, item_fingerprints: DataFrame, window: int
) -> DataFrame:
    n_fingerprints, thresholds = item_fingerprints.agg(
        F.count("*"), F.collect_set("reach")
    ).first()
    bloom_filter = np.zeros(
        min(1 << (64 * n_fingerprints).bit_length(), _MAX_FILTER_WORDS), np.int64
    )
    slot = F.shiftright("hash", 12).bitwiseAND(len(bloom_filter) - 1).alias("slot")
    bitmask = F.expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    slot_masks = (
        item_fingerprints.groupBy(slot).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    )
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts.split(batch["text"], PUNCTUATION_DELIMITED_WORD)
            columns = {
                "n_words": words.per_text,
                "fingerprints": _compute_fingerprints(
                    words, thresholds, window, broadcast_filter.value
                ),
            }
            yield pa.record_batch({name: batch[name] for name in ROW_KEY} | columns)

    texts = repartition_small_scan(select_texts(documents), "doc_id").withColumn(
        "text_hash", text_hash()
    )
    fingerprinted_docs = texts.mapInArrow(
        fingerprint_partition,
        f"doc_id bigint, text_hash bigint, {_FINGERPRINTS_SCHEMA}",
    )
    return fingerprinted_docs.withColumn("row", F.monotonically_increasing_id())


def _compute_fingerprints(
    words: TokenizedTexts,
    thresholds: Sequence[int],
    window: int,
    bloom_filter: np.ndarray | None,
) -> pa.Array:
    """Return each text's fingerprints with their ``context``: the words a match could cover, starting at ``first``."""
    word_hashes = words.hashes()
    lengths = words.per_text
    text_ends = np.repeat(words.bounds[1:], lengths)
    fingerprints = [[] for _ in lengths]
    for threshold in thresholds:
        k = threshold // 2 + 1
        max_length = min(2 * threshold - 1, window)
        ngram_hashes = hash_ngrams(word_hashes, k).view(np.int64)
        positions = winnow(ngram_hashes, threshold - k + 1)
        positions = positions[
            np.arange(len(positions)) + threshold <= text_ends[: len(positions)]
        ]
        positions = positions[find_run_offsets(positions)[:-1]]
        if bloom_filter is not None:
            hashes = ngram_hashes[positions]
            bitmasks = (1 << (hashes & 63)) | (1 << (hashes >> 6 & 63))
            positions = positions[
                bloom_filter[hashes >> 12 & (len(bloom_filter) - 1)] & bitmasks
                == bitmasks
            ]
        for pos, text_idx, ngram_hash in zip(
            positions.tolist(),
            words.text_of(positions).tolist(),
            ngram_hashes[positions].tolist(),
        ):
            start, end = words.bounds[text_idx : text_idx + 2].tolist()
            context_start = max(start, pos + k - max_length)
            fingerprints[text_idx].append(
                (
                    threshold,
                    ngram_hash,
                    context_start - start,
                    words.phrase(context_start, min(end, pos + max_length)),
                )
            )
    return pa.array(fingerprints, pa.list_(_FINGERPRINT_TYPE))


def _expand_to_passages(fingerprints: DataFrame, id_column: str) -> DataFrame:
    """Return ``id_column``, ``passage`` and ``span`` for every ``length``-word window in each fingerprint's context."""
    length = F.col("length")
    contexts = fingerprints.withColumn("words", F.split("context", " ")).filter(
        F.size("words") >= length
    )
    windows = contexts.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - length))
    )
    start = F.col("first") + F.col("shift")
    return windows.select(
        id_column,
        F.array_join(F.slice("words", F.col("shift") + 1, length), " ").alias(
            "passage"
        ),
        F.struct(start.alias("start"), (start + length).alias("end")).alias("span"),
    )


def _merge_spans(starts: str, ends: str) -> Column:
    """Merge adjacent or overlapping spans. With starts and ends each sorted, a gap is an end before the next start."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
