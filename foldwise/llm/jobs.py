"""Jobs that apply the corpus operators to whole tables, given a Spark session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import archive_reader, quality
from foldwise.llm.archive_writer import PAGE_ID_HEADER, write_packages
from foldwise.llm.class_model import ClassModel
from foldwise.llm.decontamination import find_contamination
from foldwise.llm.documents import select_texts
from foldwise.llm.license_signatures import BASE_PHRASES
from foldwise.llm.licenses import scan_licenses
from foldwise.llm.near_duplicates import find_jaccard_groups
from foldwise.llm.packing import pack_documents
from foldwise.llm.sharding import assign_shards, shard_for_key
from foldwise.llm.templates import extract_main_text
from foldwise.llm.url_filter import ALLOW, BLOCK, ListedRule, RuleMiner, classify_urls
from foldwise.llm.urls import extract_path
from foldwise.operators.lookup import lookup_join
from foldwise.sources.tables import read_table, repartition_small_scan
from foldwise.sources.workspace import materialize, resolve_output_folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
LISTED_URL_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using the template shared by its host's pages."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_classes",
    )


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based language model, holding out one seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    ).eqNullSafe(2)
    model = ClassModel.fit(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard after resharding to ``n_shards + 1``."""
    documents = select_texts(read_table(spark, data_dir, "documents"))
    manifest = documents.select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest, "doc_id", n_shards).withColumn(
        "grown_shard", shard_for_key("doc_id", n_shards + 1)
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences, and return the segments with a checksum of their token ids."""
    return build_packed_segments(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).drop("ids")


def build_packed_segments(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the packed segments with their token ids. The default tokenizer is loaded from ``$TOKENIZER_DIR``."""
    segments = pack_documents(
        documents,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages under ``packages``, then read every record back and report its payload size and digest."""
    packages_dir = f"{resolve_output_folder(spark, output_dir)}/packages"
    write_packages(read_table(spark, data_dir, "pages"), packages_dir)
    records = archive_reader.read_records(
        archive_reader.read_index(archive_reader.list_members(spark, packages_dir))
    )
    record_metadata = records.select(
        "record_type",
        "record_id",
        "refers_to",
        F.col("headers")[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    return archive_reader.resolve_revisits(
        record_metadata, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and base phrase positions, including matches inside longer notices."""

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_PHRASES)
    )
    unsuppressed_detections = F.filter(
        "detections", lambda detection: ~detection["suppressed"]
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(F.concat(base_detections, unsuppressed_detections)).alias(
            "labels"
        ),
        F.coalesce(
            F.array_max(unsuppressed_detections["confidence"]), F.lit(0.0)
        ).alias("score"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are linked by a Jaccard similarity of 0.75 or more over five-word shingles."""
    return find_jaccard_groups(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, record the rules it fails, and apply the standard policy."""
    metrics = quality.compute_quality_metrics(
        repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics.select(
        *leading_columns,
        (~quality.MINIMAL.keeps()).alias("base_failed"),
        quality.STANDARD.keeps().alias("kept"),
        F.lit(quality.STANDARD.version).alias("policy"),
        *(name for name in metrics.columns if name not in leading_columns),
    )


def ablate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that each quality policy would keep with any one rule removed or added."""
    return quality.ablate_rules(
        quality.compute_quality_metrics(
            repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")
        )
    )


def filter_page_urls(
    spark: SparkSession,
    data_dir: str,
    miner: RuleMiner = RuleMiner(),
    doc_id_in_path: str = r"/(\d+)[^/]*/?$",
) -> DataFrame:
    """Classify every page's URL using the listed rules and rules mined from the pages of labelled documents.

    ``doc_id_in_path`` is a regex that extracts the document id from a page's URL path. The page is a training
    example for blocking if any label marks that document as toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels")
    should_block = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = materialize(
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max(should_block).alias("blocked"))
    )
    doc_id = F.regexp_extract(extract_path(), doc_id_in_path, 1).try_cast("bigint")
    labelled_urls = lookup_join(
        pages.select("url"), doc_labels, {"doc_id": doc_id}, spread_by="url"
    )
    return classify_urls(pages, LISTED_URL_RULES, miner.mine(labelled_urls))


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, with a count and digest of the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
