"""Tests for the LLM jobs on the provided test tables and on empty tables."""

import re
import zlib
from html import unescape

import pytest
from foldwise.llm import jobs, jobs_sql
from foldwise.sources.tables import read_table
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    jobs.archive_pages: jobs_sql.ARCHIVED_PAYLOADS,
    jobs.report_licenses: jobs_sql.BASE_LICENSE_PHRASES,
    jobs.report_contamination: jobs_sql.BENCHMARK_HITS,
}


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table_name in ("documents", "pages", "labels", "benchmark"):
        read_table(spark, small_dir, table_name).limit(0).write.parquet(
            f"{folder}/{table_name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_dir, job):
    expected = run_sql(SQL_BY_JOB[job], small_dir)
    assert_same_rows(job(spark, small_dir).select(expected.schema.names), expected)


def test_extracts_article_text_from_pages(spark, small_dir):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page.page_id: extract_article(page.html)
        for page in read_table(spark, small_dir, "pages").collect()
    }
    actual = jobs.extract_page_texts(spark, small_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected and all(
        row.n_chars == len(row.text) for row in actual
    )


def test_class_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = jobs.score_perplexity(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert (
        sum(
            row.score - row.base_score - 0.1 * row.n_tokens
            for row in rows
            if row.held_out
        )
        > 0
    )


def test_shard_manifest_describes_every_document(spark, small_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, small_dir, "documents").collect()
    }
    rows = jobs.shard_documents(spark, small_dir).collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in sorted(texts.items())
    ]
    assert {row.shard for row in rows} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in rows
    )
