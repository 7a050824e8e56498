"""Near-duplicate detection by Jaccard similarity of word shingle sets.

Unrelated texts share no shingles, so they are equidistant from any pivot and a metric join alone cannot
partition them. Prefix filtering is therefore applied first: two matching sets must share one of the rarest
shingles of each, their anchors. Sets connected through shared anchors form the initial regions of the metric
join, which finds every matching pair of distinct sets. No matching pair spans two regions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_integer
from foldwise.llm.arrays import lengths_to_offsets, find_run_offsets
from foldwise.llm.components import connected_components
from foldwise.llm.counts import Buckets, count_across_blocks, map_blocks_with_counts
from foldwise.llm.documents import ROW_KEY, DocumentBlocks, join_decisions
from foldwise.llm.metric_join import join_regions
from foldwise.llm.words import WHITESPACE_DELIMITED_WORD, TokenizedTexts, hash_ngrams
from foldwise.operators.lookup import lookup_join
from foldwise.sources.workspace import materialize

_PROFILES_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, digest string, elements binary, anchors array<bigint>"


def find_jaccard_groups(
    documents: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Group documents by linking all pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on whitespace, with A-Z lowercased. A text with fewer than ``shingle_size`` words yields one
    shingle. A null or blank text has no shingles and matches nothing, not even its duplicates. Shingles are
    compared by 64-bit hash. Each row is treated as a separate document, so duplicate rows match each other.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the connected
        component, null only if all are null), ``n_links`` (the number of direct matches), and ``text_hash``.
    """
    return _assign_groups(documents, shingle_size, threshold).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate each ``find_jaccard_groups`` group to one row with the smallest ID, preserving all columns."""
    linked_df = _assign_groups(documents, shingle_size, threshold).filter(
        F.col("n_links") > 0
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    decisions_df = linked_df.groupBy(*ROW_KEY, is_canonical.alias("stays")).count()
    flagged_df = join_decisions(
        documents, decisions_df.filter(~F.col("stays") | (F.col("count") > 1))
    )
    deduplicated_df = flagged_df.filter("stays").dropDuplicates(list(ROW_KEY))
    return (
        flagged_df.filter(F.col("stays").isNull())
        .union(deduplicated_df)
        .select("document.*")
    )


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
    words = TokenizedTexts.split(texts, WHITESPACE_DELIMITED_WORD)
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(ngram_hashes[start : end - shingle_size + 1])
            shingle_sets.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]])
        else:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _assign_groups(
    documents: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return each row's ``n_links`` and its group's canonical row (``first``), both null for non-candidates."""
    require_integer("number of words in a shingle", shingle_size, 1)
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold!r}"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    indexed_df = _build_profiles(documents, shingle_size, min_similarity).withColumn(
        "row", F.monotonically_increasing_id()
    )
    profiles_df = materialize(indexed_df)

    # Collapse identical shingle sets into a single node weighted by row count.
    candidates_df = profiles_df.filter(F.col("digest").isNotNull())
    nodes_df = materialize(
        candidates_df.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.count("*").alias("weight"),
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)).alias(
                "first"
            ),
        )
    )
    sets_df = lookup_join(
        candidates_df.withColumnRenamed("row", "node"),
        nodes_df.select("node", "weight"),
        ["node"],
        spread_by="node",
    )
    sets_df = sets_df.filter(F.col("weight").isNotNull())
    members_df = lookup_join(
        sets_df.select("node", "weight", "elements"),
        _assign_regions(sets_df),
        ["node"],
        spread_by="node",
    )
    links_df = materialize(
        join_regions(members_df.filter(F.col("region").isNotNull()), min_similarity)
    )

    groups_df = _describe_groups(nodes_df, links_df)
    result_df = lookup_join(
        profiles_df.select(*ROW_KEY, "n_shingles", "digest", "row"),
        groups_df,
        ["digest"],
        spread_by="row",
    )
    return result_df.drop("digest", "row")


def _build_profiles(
    documents: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Count shingles across the corpus and attach the shingle set and anchors to each match candidate.

    A match must contain at least a ``threshold`` fraction of a set, which caps the number of shingles it can miss.
    With shingles ordered rarest first, a prefix one longer than that cap contains the rarest shared shingle.
    Shingles unique to one document can be omitted from the anchors.
    """
    blocks = DocumentBlocks.deal(documents)
    # Truncated hashes halve the shuffle size. A collision may enlarge a region but never loses a match.
    buckets = Buckets(1 << 32)
    n_keys = np.uint64(ceil(blocks.count / 2) << 32)

    def extract_keys(block: pa.Table) -> np.ndarray:
        return (build_shingle_sets(block["text"], shingle_size)[0] % n_keys).view(
            np.int64
        )

    def profile_block(block: pa.Table, counts: np.ndarray) -> pa.Table:
        shingles, offsets = build_shingle_sets(block["text"], shingle_size)
        keys = (shingles % n_keys).view(np.int64)
        sizes = np.diff(offsets)
        counts = counts[np.unique(keys, return_inverse=True)[1]]
        n_singletons = np.diff(lengths_to_offsets(counts == 1)[offsets])
        prefix_lengths = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
            + 1
        )
        digests, elements, anchors = ([None] * len(block) for _ in range(3))
        for row in np.flatnonzero((n_singletons < prefix_lengths) & (sizes > 0)):
            span = slice(offsets[row], offsets[row + 1])
            elements[row] = shingles[span].tobytes()
            digests[row] = xxhash.xxh3_128_hexdigest(elements[row])
            anchors[row] = keys[span][
                np.lexsort((keys[span], counts[span]))[
                    n_singletons[row] : prefix_lengths[row]
                ]
            ]
        profile_columns = {
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.string()),
            "elements": pa.array(elements, pa.binary()),
            "anchors": pa.array(anchors, pa.list_(pa.int64())),
        }
        return pa.table({name: block[name] for name in ROW_KEY} | profile_columns)

    return map_blocks_with_counts(
        blocks,
        count_across_blocks(blocks, extract_keys, buckets),
        profile_block,
        _PROFILES_SCHEMA,
    )


def _assign_regions(sets_df: DataFrame) -> DataFrame:
    """Assign the same ``region`` to nodes that are connected through shared anchors."""
    node_anchors_df = sets_df.select("node", F.explode("anchors").alias("anchor"))
    node_ranges_df = node_anchors_df.groupBy("anchor").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    shared_anchors_df = materialize(
        node_ranges_df.filter(F.col("first") != F.col("last")).drop("last")
    )
    edges_df = (
        lookup_join(node_anchors_df, shared_anchors_df, ["anchor"], spread_by="node")
        .select("node", "first")
        .dropna()
    )
    return connected_components(edges_df).withColumnRenamed("component", "region")


def _describe_groups(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    components_df = connected_components(links_df.select("node", "root"))
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labeled_df = nodes_df.join(components_df, "node", "left").join(
        link_counts_df, "node", "left"
    )
    labeled_df = materialize(
        labeled_df.select(
            "digest",
            "first",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        )
    )
    canonical_df = materialize(
        labeled_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    return materialize(
        lookup_join(
            labeled_df.drop("first"), canonical_df, ["component"], spread_by="digest"
        ).drop("component")
    )
