"""A class-based bigram language model (Brown et al., 1992) for scoring documents by perplexity.

``P(word | previous) = P(class of word | class of previous) * P(word | class of word)``. Every training word has
its own emission count and class, stored in a table that is never broadcast. Words are clustered individually,
regardless of vocabulary size. Rare words have too little context for that, so those with the same suffix are
clustered together as one unit. These suffix groups also provide classes for out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.checks import require_integer
from foldwise.llm.arrays import lengths_to_offsets, count_unique, slice_text_batches
from foldwise.llm.counts import (
    PACKED_COUNTS_SCHEMA,
    Buckets,
    CompressedBuckets,
    KeyCounts,
    CountTable,
    iter_buckets,
    map_blocks_with_counts,
)
from foldwise.llm.documents import DocumentBlocks, estimate_block_count, select_texts
from foldwise.llm.exchange import (
    BOUNDARY,
    Clustering,
    pack_bucket,
    can_broadcast,
    cluster_units,
)
from foldwise.llm.words import WHITESPACE_DELIMITED_WORD, TokenizedTexts
from foldwise.sources import files
from foldwise.sources.tables import repartition_small_scan
from foldwise.sources.workspace import materialize, overwrite_table

SUFFIX_BYTES = 3
_SUFFIX_BITS = 11
_N_SUFFIX_GROUPS = 1 << _SUFFIX_BITS
_END_KEY = 0
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class UnitIndex:
    """Assigns ids to clustering units: the boundary, the suffix groups, and words seen at least ``min_count`` times.

    Words are numbered in key order, and ``bounds`` holds the starting offset of each vocabulary bucket. Suffix
    groups occur in many bigrams, so they are interleaved evenly with the words to avoid skewing one shard.
    """

    min_count: int
    span: int
    bounds: np.ndarray

    @classmethod
    def count(cls, vocabulary: CountTable, min_count: int) -> UnitIndex:
        span = vocabulary.buckets.span

        def count_frequent_words(keys: np.ndarray, counts: np.ndarray) -> dict:
            return {
                "bucket": keys[:1] // span,
                "n": [_is_frequent_word(keys, counts, min_count).sum()],
            }

        buckets, sizes = vocabulary.map_buckets(
            count_frequent_words, "bucket bigint, n bigint"
        ).toArrow()
        return cls(
            min_count,
            span,
            lengths_to_offsets(np.bincount(buckets.to_numpy(), sizes.to_numpy())),
        )

    @property
    def stride(self) -> int:
        """The spacing between suffix group ids. It is odd, so that the groups are not all reassigned at once."""
        return 3 + int(self.bounds[-1]) // (1 + _N_SUFFIX_GROUPS) // 2 * 2

    def __len__(self) -> int:
        return (1 + _N_SUFFIX_GROUPS) * self.stride

    def of_bucket(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the unit id of each word in a complete vocabulary bucket."""
        is_frequent = _is_frequent_word(keys, counts, self.min_count)
        ranks = self.bounds[keys[0] // self.span] + np.cumsum(is_frequent) - 1
        return self.or_group(
            keys, is_frequent * (1 + ranks + ranks // (self.stride - 1))
        )

    def or_group(self, keys: np.ndarray, unit_ids: np.ndarray) -> np.ndarray:
        """Fall back to the unit id of the key's suffix group where ``unit_ids`` is 0."""
        return np.where(unit_ids > 0, unit_ids, _get_suffix_groups(keys) * self.stride)


@dataclass(frozen=True)
class ClassModel:
    """Counts and classes for ``n_tokens`` training tokens of ``n_types`` types, plus class bigram counts.

    Tokens are whitespace-delimited words with A-Z lowercased, plus one end token per text. ``vocabulary`` stores
    ``count * n_classes + class`` for each type. Unseen words get their class from ``group_classes`` by suffix.
    """

    vocabulary: CountTable
    n_tokens: int
    n_types: int
    group_classes: np.ndarray
    pairs: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_classes: int = 64,
        n_rounds: int = 8,
        min_count: int = 10,
    ) -> ClassModel:
        """Fit the model on all tokens of all rows. If the input is empty, every token is out of vocabulary.

        Words with at least ``min_count`` occurrences are clustered individually, regardless of corpus size.
        """
        require_integer("number of classes", n_classes, 2)
        texts = repartition_small_scan(select_texts(documents), "doc_id").select("text")
        n_buckets = ceil(estimate_block_count(documents) / 2)

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
            return (
                count_unique(hash_tokens(batch["text"])[0])
                for batch in slice_text_batches(batches)
            )

        vocabulary = CountTable.build(
            texts, count_words, Buckets(((1 << 63) - 1) // n_buckets)
        )
        bucket_sizes = vocabulary.map_buckets(
            lambda keys, counts: {"n": [counts.sum()], "v": [len(keys)]},
            "n bigint, v bigint",
        )
        n_tokens, n_types = (
            total or 0 for total in bucket_sizes.groupBy().sum().first()
        )
        unit_index = UnitIndex.count(vocabulary, min_count)
        bigrams = _count_bigrams(documents, vocabulary, unit_index, n_buckets)
        clustering, class_bigrams = cluster_units(
            bigrams, len(unit_index), n_tokens, n_classes, n_rounds
        )
        class_vocabulary = _with_classes(vocabulary, unit_index, clustering)
        return cls(
            class_vocabulary,
            n_tokens,
            n_types,
            _get_suffix_group_classes(unit_index, clustering),
            class_bigrams,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ClassModel:
        metadata = files.read_json(spark, f"{folder}/model.json")
        if not metadata:
            raise FileNotFoundError(f"The model in {folder} was not saved completely")
        vocabulary = CountTable(
            spark.read.parquet(f"{folder}/vocabulary"), Buckets(metadata["span"])
        )
        group_classes = np.array(metadata["group_classes"])
        class_bigrams = np.array(metadata["pairs"])
        return cls(
            vocabulary,
            metadata["n_tokens"],
            metadata["n_types"],
            group_classes,
            class_bigrams,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, overwriting any existing one. The metadata stays empty until the counts are written."""
        files.write_json(spark, f"{folder}/model.json", {})
        overwrite_table(self.vocabulary.runs, f"{folder}/vocabulary")
        sizes = {
            "span": self.vocabulary.buckets.span,
            "n_tokens": self.n_tokens,
            "n_types": self.n_types,
        }
        arrays = {"group_classes": self.group_classes, "pairs": self.pairs}
        files.write_json(
            spark,
            f"{folder}/model.json",
            sizes | {name: arrays[name].tolist() for name in arrays},
        )

    def classes_of(self, words: list[str]) -> np.ndarray:
        """Return the class of each item in ``words``. Each item must be a single word."""
        keys = hash_tokens(pa.array([" ".join(words)]))[0][:-1]
        vocabulary = self.vocabulary

        def select_requested(bucket_keys: np.ndarray, entries: np.ndarray) -> dict:
            is_requested = np.isin(bucket_keys, keys)
            return {"key": bucket_keys[is_requested], "entry": entries[is_requested]}

        runs = vocabulary.runs.filter(
            F.col("bucket").isin(np.unique(keys // vocabulary.buckets.span).tolist())
        )
        matches = _collect_sorted(
            CountTable(runs, vocabulary.buckets).map_buckets(
                select_requested, "key bigint, entry bigint"
            )
        )
        return _lookup_counts_and_classes(
            keys, _lookup_values(keys, *matches), self.group_classes, len(self.pairs)
        )[1]

    def smoothed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothed transition probabilities and the per-class totals that normalize emission counts.

        Each class that can contain unseen words reserves one count for them. Each row of the transition matrix
        gets ``n_classes`` pseudo-counts, distributed in proportion to the class totals.
        """
        n_classes = len(self.pairs)
        totals = self.pairs.sum(axis=0) + np.isin(
            np.arange(n_classes), self.group_classes[1:]
        )
        totals[BOUNDARY] = max(totals[BOUNDARY], 1)
        transitions = self.pairs + n_classes * totals / totals.sum()
        return transitions / transitions.sum(axis=1, keepdims=True), totals

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of each document. A null or empty text consists of only the end token.

        Returns:
            For each row ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` (log10 unigram
            probability with add-one smoothing), and this model's ``score`` (log10 probability) and ``perplexity``.
        """
        group_classes = self.group_classes
        n_classes = len(self.pairs)
        unigram_total = self.n_tokens + self.n_types + 1
        transitions, totals = self.smoothed()
        log_weights = np.log10(
            transitions / np.maximum(totals, 1),
            out=np.zeros_like(transitions),
            where=transitions > 0,
        )

        def score_block(block: pa.Table, entries: np.ndarray) -> pa.Table:
            keys, offsets = hash_tokens(block["text"])
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            counts, classes = _lookup_counts_and_classes(
                unique_keys, entries, group_classes, n_classes
            )
            token_classes = classes[inverse]
            token_metrics = {
                "n_known": np.sign(counts)[inverse],
                "base_score": np.log10((counts + 1) / unigram_total)[inverse],
                "score": log_weights[np.roll(token_classes, 1), token_classes]
                + np.log10(np.maximum(counts, 1))[inverse],
            }
            doc_metrics = {
                name: np.add.reduceat(values, offsets[:-1])
                for name, values in token_metrics.items()
            }
            return pa.table(
                {"doc_id": block["doc_id"], "n_tokens": np.diff(offsets), **doc_metrics}
            )

        blocks = DocumentBlocks.deal(documents)
        lookup_results = self.vocabulary.answer(
            blocks, lambda block: hash_tokens(block["text"])[0]
        )
        scores = map_blocks_with_counts(
            blocks, lookup_results, score_block, _SCORES_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def hash_tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return 63-bit token hashes, whose low bits depend only on the suffix, and the token offsets of the texts."""
    words = TokenizedTexts.split(texts, WHITESPACE_DELIMITED_WORD)
    keys = (words.hashes() >> (_SUFFIX_BITS + 1) << _SUFFIX_BITS) | words.ending_hashes(
        SUFFIX_BYTES
    ) & (_N_SUFFIX_GROUPS - 1)
    return np.insert(
        keys.view(np.int64), words.bounds[1:], _END_KEY
    ), words.bounds + np.arange(len(words.bounds))


def _is_frequent_word(
    keys: np.ndarray, counts: np.ndarray, min_count: int
) -> np.ndarray:
    return (counts >= min_count) & (keys != _END_KEY)


def _get_suffix_groups(keys: np.ndarray) -> np.ndarray:
    return np.where(keys == _END_KEY, BOUNDARY, 1 + keys % _N_SUFFIX_GROUPS)


def _collect_sorted(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().sort_by("key")]


def _lookup_values(
    query_keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(sorted_keys, query_keys)
    return np.where(
        np.append(sorted_keys, -1)[indices] == query_keys,
        np.append(values, 0)[indices],
        0,
    )


def _lookup_counts_and_classes(
    keys: np.ndarray, entries: np.ndarray, group_classes: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    counts, classes = np.divmod(entries, n_classes)
    return counts, np.where(
        counts > 0, classes, group_classes[_get_suffix_groups(keys)]
    )


def _count_bigrams(
    documents: DataFrame, vocabulary: CountTable, unit_index: UnitIndex, n_buckets: int
) -> CountTable:
    """Count the unit id pairs of adjacent tokens, keyed by ``first * len(unit_index) + second``."""
    word_buckets = vocabulary.buckets
    bigram_buckets = CompressedBuckets(ceil(len(unit_index) ** 2 / n_buckets))

    def count_pairs(
        texts: pa.Array | pa.ChunkedArray,
        get_unit_ids: Callable[[np.ndarray], np.ndarray],
    ) -> KeyCounts:
        unique_keys, inverse = np.unique(hash_tokens(texts)[0], return_inverse=True)
        unit_ids = unit_index.or_group(unique_keys, get_unit_ids(unique_keys))[inverse]
        return count_unique(np.roll(unit_ids, 1) * len(unit_index) + unit_ids)

    def select_frequent_words(keys: np.ndarray, counts: np.ndarray) -> dict:
        is_frequent = _is_frequent_word(keys, counts, unit_index.min_count)
        return {
            "key": keys[is_frequent],
            "unit": unit_index.of_bucket(keys, counts)[is_frequent],
        }

    if can_broadcast(documents.sparkSession, len(unit_index)):
        frequent_words = _collect_sorted(
            vocabulary.map_buckets(select_frequent_words, "key bigint, unit bigint")
        )

        def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
            return (
                count_pairs(
                    batch["text"], lambda keys: _lookup_values(keys, *frequent_words)
                )
                for batch in slice_text_batches(batches)
            )

        return CountTable.build(
            repartition_small_scan(select_texts(documents), "doc_id").select("text"),
            count_slices,
            bigram_buckets,
        )

    def count_block(block: pa.Table, unit_ids: np.ndarray) -> pa.Table:
        return bigram_buckets.pack(*count_pairs(block["text"], lambda keys: unit_ids))

    word_units = vocabulary.map_buckets(
        lambda keys, counts: pack_bucket(
            word_buckets, keys, unit_index.of_bucket(keys, counts)
        ),
        PACKED_COUNTS_SCHEMA,
    )
    blocks = DocumentBlocks.deal(documents)
    lookup_results = CountTable(word_units, word_buckets).answer(
        blocks, lambda block: hash_tokens(block["text"])[0]
    )
    partial_counts = map_blocks_with_counts(
        blocks, lookup_results, count_block, PACKED_COUNTS_SCHEMA
    )
    return CountTable.build(
        partial_counts,
        lambda batches: iter_buckets(batches, bigram_buckets),
        bigram_buckets,
    )


def _with_classes(
    vocabulary: CountTable, unit_index: UnitIndex, clustering: Clustering
) -> CountTable:
    buckets = vocabulary.buckets
    n_classes = clustering.n_classes

    def assign_classes(
        keys: np.ndarray, counts: np.ndarray, classes: np.ndarray
    ) -> dict:
        return pack_bucket(
            buckets,
            keys,
            counts * n_classes + classes[unit_index.of_bucket(keys, counts)],
        )

    return CountTable(
        materialize(
            clustering.map_buckets(
                vocabulary, unit_index.of_bucket, assign_classes, PACKED_COUNTS_SCHEMA
            )
        ),
        buckets,
    )


def _get_suffix_group_classes(
    unit_index: UnitIndex, clustering: Clustering
) -> np.ndarray:
    """Return the class of the boundary and of each suffix group. Empty groups are assigned round-robin."""

    def select_suffix_groups(unit_ids: np.ndarray, classes: np.ndarray) -> dict:
        groups, remainder = np.divmod(unit_ids, unit_index.stride)
        return {"key": groups[remainder == 0], "class": classes[remainder == 0]}

    groups, learned_classes = _collect_sorted(
        clustering.table.map_buckets(select_suffix_groups, "key bigint, class bigint")
    )
    classes = np.append(
        BOUNDARY, 1 + np.arange(_N_SUFFIX_GROUPS) % (clustering.n_classes - 1)
    )
    classes[groups] = learned_classes
    return classes
